WITH routes AS (
    SELECT f.id, floor(haversine_km(o.lat, o.lon, d.lat, d.lon)) AS distance
    FROM (SELECT DISTINCT * EXCLUDE (year, month, day, hour) FROM clean_flights) f
    JOIN clean_airports o ON o.iata = f.origin_airport_iata
    JOIN clean_airports d ON d.iata = f.destination_airport_iata
    WHERE distance IS NOT NULL
), labels AS (
    SELECT f.id, o.continent AS origin_continent
    FROM clean_flights f
    LEFT JOIN legacy_placed_airports o ON o.iata = f.origin_airport_iata
    LEFT JOIN clean_airports d ON d.iata = f.destination_airport_iata
)
SELECT origin_continent, sum(distance * r.n * l.n) / sum(r.n * l.n) AS avg_distance_km
FROM (SELECT id, distance, count(*) AS n FROM routes GROUP BY ALL) r
JOIN (SELECT id, origin_continent, count(*) AS n FROM labels GROUP BY ALL) l USING (id)
GROUP BY origin_continent
ORDER BY origin_continent NULLS FIRST
