-- The legs that shortest_routes_from_hub may take.
SELECT id, src, dst, CAST(floor(haversine_km(o.lat, o.lon, d.lat, d.lon)) AS INTEGER) AS km
FROM flown_legs
JOIN current_airports o ON o.iata = src
JOIN current_airports d ON d.iata = dst
WHERE km IS NOT NULL
