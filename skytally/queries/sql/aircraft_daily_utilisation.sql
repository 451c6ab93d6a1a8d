WITH intervals AS (
    SELECT icao_24bit, id, min(time) AS first_time, max(time) AS last_time
    FROM timed_flights
    WHERE airborne AND icao_24bit IS NOT NULL
    GROUP BY icao_24bit, id
    HAVING min(time) < max(time)
), parts AS (
    SELECT icao_24bit, id, day_start,
           greatest(first_time, day_start) AS since, least(last_time, day_start + 86400) AS till
    FROM (SELECT *, unnest(range(floor_to(first_time, 86400), last_time, 86400)) AS day_start FROM intervals)
), swept AS (
    SELECT *, max(till) OVER (
        PARTITION BY icao_24bit, day_start ORDER BY since, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS covered_till
    FROM parts
)
SELECT icao_24bit, day_start,
       CAST(sum(greatest(till - greatest(since, covered_till), 0)) AS BIGINT) AS airborne_seconds, count(*) AS flights
FROM swept
GROUP BY icao_24bit, day_start
