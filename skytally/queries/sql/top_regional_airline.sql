SELECT o.continent AS origin_continent, f.airline_iata, count(*) AS flight_count, 1 AS max_count
FROM clean_flights f
JOIN legacy_placed_airports o ON o.iata = f.origin_airport_iata
JOIN legacy_placed_airports d ON d.iata = f.destination_airport_iata
WHERE o.continent = d.continent
GROUP BY o.continent, f.airline_iata
QUALIFY row_number() OVER (PARTITION BY o.continent ORDER BY flight_count DESC, f.airline_iata NULLS LAST) = 1
