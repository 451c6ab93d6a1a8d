SELECT o.continent AS origin_continent, d.continent AS destination_continent, count(*) AS flights,
       count(DISTINCT f.airline_icao) AS airlines, count(*) / sum(count(*)) OVER (PARTITION BY o.continent) AS share
FROM latest_rows f
LEFT JOIN placed_airports o ON o.iata = f.origin_airport_iata
LEFT JOIN placed_airports d ON d.iata = f.destination_airport_iata
GROUP BY o.continent, d.continent
