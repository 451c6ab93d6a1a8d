SELECT id, points, flown_km, haversine_km(first_lat, first_lon, last_lat, last_lon) AS direct_km,
       CASE WHEN direct_km >= 1 THEN flown_km / direct_km END AS detour
FROM (
    SELECT id, count(*) AS points, sum(km) AS flown_km, arg_min(lat, time) AS first_lat,
           arg_min(lon, time) AS first_lon, arg_max(lat, time) AS last_lat, arg_max(lon, time) AS last_lon
    FROM track_steps
    GROUP BY id
)
WHERE points >= 2
