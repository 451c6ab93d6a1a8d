SELECT CAST(year(stored) AS INTEGER) AS year, CAST(month(stored) AS INTEGER) AS month,
       CAST(day(stored) AS INTEGER) AS day, CAST(hour(stored) AS INTEGER) AS hour, count(*) AS observations,
       count(*) FILTER (stored <> landed) AS moved_in, count(*) FILTER (time IS NULL) AS untimed
FROM (
    SELECT time, make_timestamp(year, month, day, hour, 0, 0) AS landed,
           coalesce(make_timestamp(floor_to(time, 3600) * 1000000), landed) AS stored
    FROM flights
)
GROUP BY stored
