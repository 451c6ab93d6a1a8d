WITH reports AS (
    SELECT id, time, alt, lat, lon
    FROM timed_flights
    WHERE airborne AND alt >= 10000 AND abs(lat) <= 90 AND abs(lon) <= 180
), meetings AS (
    SELECT a.id AS id_a, b.id AS id_b, a.time AS time_a, b.time AS time_b,
           haversine_km(a.lat, a.lon, b.lat, b.lon) AS km
    FROM (SELECT *, time + unnest(range(-15, 16)) AS partner_time FROM reports) a
    JOIN reports b ON b.time = a.partner_time
    WHERE a.id < b.id AND abs(a.alt - b.alt) < 1000
)
SELECT id_a, id_b, min(least(time_a, time_b)) AS first_time, max(greatest(time_a, time_b)) AS last_time,
       min(km) AS min_km
FROM meetings
WHERE km < 9.26
GROUP BY id_a, id_b
