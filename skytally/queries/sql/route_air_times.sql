WITH placed AS (
    SELECT m.*, m.time - m.previous_time <= 300 AS timed,
           haversine_km(p.lat, p.lon, o.lat, o.lon) AS to_origin,
           haversine_km(p.lat, p.lon, d.lat, d.lon) AS to_destination,
           least(to_origin, to_destination) <= 50
               AND CASE WHEN takeoff THEN to_origin < to_destination ELSE to_destination < to_origin END AS as_filed,
           CAST(floor(haversine_km(o.lat, o.lon, d.lat, d.lon)) AS INTEGER) AS route_km
    FROM routed_movements m
    LEFT JOIN track_points p USING (id, time)
    LEFT JOIN current_airports o ON o.iata = m.origin
    LEFT JOIN current_airports d ON d.iata = m.destination
    WHERE origin IS NOT NULL AND destination IS NOT NULL
), legs AS (
    SELECT origin, destination, route_km,
           CASE WHEN as_filed AND lag(as_filed) OVER w THEN time - lag(time) OVER w END AS seconds
    FROM placed
    WINDOW w AS (PARTITION BY id ORDER BY time)
    QUALIFY NOT takeoff AND timed AND lag(timed) OVER w
)
SELECT origin AS origin_airport_iata, destination AS destination_airport_iata, count(seconds) AS flights,
       count(*) - count(seconds) AS flights_elsewhere, min(seconds) AS min_seconds, avg(seconds) AS avg_seconds,
       max(seconds) AS max_seconds, route_km, route_km * 3600 / avg(seconds) AS avg_kmh
FROM legs
GROUP BY origin, destination, route_km
