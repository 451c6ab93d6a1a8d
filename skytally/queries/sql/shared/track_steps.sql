-- Each track point with the one before it.
SELECT *, haversine_km(previous_lat, previous_lon, lat, lon) AS km
FROM (
    SELECT *, lag(time) OVER w AS previous_time, lag(lat) OVER w AS previous_lat, lag(lon) OVER w AS previous_lon
    FROM track_points
    WINDOW w AS (PARTITION BY id ORDER BY time)
)
