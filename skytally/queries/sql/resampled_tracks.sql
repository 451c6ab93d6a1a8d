WITH ticks AS (
    SELECT *, unnest(range(floor_to(previous_time, 60) + 60, time, 60)) AS tick,
           lon - previous_lon - CASE WHEN abs(lon - previous_lon) > 180 THEN 360 * sign(lon - previous_lon) ELSE 0 END
               AS eastward
    FROM track_steps
    WHERE time - previous_time <= 600
), between_points AS (
    SELECT id, tick, (tick - previous_time) / (time - previous_time) AS progress,
           previous_lat + progress * (lat - previous_lat) AS y, previous_lon + progress * eastward AS x
    FROM ticks
)
SELECT id, time, lat AS latitude, lon AS longitude, false AS interpolated FROM track_points WHERE time % 60 = 0
UNION ALL
SELECT id, tick, y, CASE WHEN abs(x) > 180 THEN x - 360 * sign(x) ELSE x END, true FROM between_points
