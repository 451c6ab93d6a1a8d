SELECT id, count(*) AS observations, count(DISTINCT time) AS moments, min(time) AS first_time,
       max(time) AS last_time, max(time) - min(time) AS span_seconds,
       nullif(max(gap), 0) AS longest_gap_seconds, max(alt) AS max_altitude
FROM (SELECT *, time - lag(time) OVER (PARTITION BY id ORDER BY time) AS gap FROM timed_flights)
GROUP BY id
