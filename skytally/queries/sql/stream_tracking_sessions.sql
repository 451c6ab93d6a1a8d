WITH moments AS (
    SELECT id, time, count(*) AS messages, time - lag(time) OVER (PARTITION BY id ORDER BY time) AS gap
    FROM streamed_reports
    GROUP BY id, time
)
SELECT id, min(time) AS first_time, max(time) AS last_time, CAST(sum(messages) AS BIGINT) AS observations
FROM (SELECT *, count(*) FILTER (gap > 300) OVER (PARTITION BY id ORDER BY time) AS breaks FROM moments)
GROUP BY id, breaks
