SELECT CAST(floor_to(previous_lat, 4) AS INTEGER) AS south, CAST(floor_to(previous_lon, 4) AS INTEGER) AS west,
       count(*) AS steps, count(*) FILTER (time - previous_time > 300) AS losses,
       avg(time - previous_time) FILTER (time - previous_time > 300) AS avg_silence_seconds,
       losses / steps AS loss_share
FROM track_steps
WHERE previous_time IS NOT NULL
GROUP BY south, west
