SELECT origin_continent, count(*) AS flights, avg(distance) AS avg_distance_km
FROM (
    SELECT o.continent AS origin_continent, floor(haversine_km(o.lat, o.lon, d.lat, d.lon)) AS distance
    FROM latest_rows f
    JOIN placed_airports o ON o.iata = f.origin_airport_iata
    JOIN placed_airports d ON d.iata = f.destination_airport_iata
)
WHERE distance IS NOT NULL
GROUP BY origin_continent
