SELECT o.continent, f.airline_iata, count(*) AS flights
FROM latest_rows f
JOIN placed_airports o ON o.iata = f.origin_airport_iata
JOIN placed_airports d ON d.iata = f.destination_airport_iata
WHERE f.airborne AND f.airline_iata IS NOT NULL AND o.continent = d.continent
GROUP BY o.continent, f.airline_iata
QUALIFY row_number() OVER (PARTITION BY o.continent ORDER BY count(*) DESC, f.airline_iata) = 1
