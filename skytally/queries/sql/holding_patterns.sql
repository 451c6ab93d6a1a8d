WITH headings AS (
    SELECT id, time, min(as_integer(heading)) AS degrees
    FROM timed_flights
    WHERE airborne AND as_integer(heading) BETWEEN 0 AND 360
    GROUP BY id, time
), steps AS (
    SELECT id, time, lag(time) OVER w AS since, (degrees - lag(degrees) OVER w + 540) % 360 - 180 AS turn,
           row_number() OVER w AS step
    FROM headings
    WINDOW w AS (PARTITION BY id ORDER BY time)
), islands AS (
    SELECT *, step - row_number() OVER (PARTITION BY id, sign(turn) ORDER BY time) AS island
    FROM steps
    WHERE time - since <= 180 AND abs(turn) >= 20
)
SELECT id, min(since) AS first_time, max(time) AS last_time, CAST(sum(turn) AS BIGINT) AS turn_degrees
FROM islands
GROUP BY id, sign(turn), island
HAVING abs(sum(turn)) >= 360
