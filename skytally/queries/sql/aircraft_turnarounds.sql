WITH legs AS (
    SELECT icao_24bit, id, min(time) AS first_time, max(time) AS last_time,
           first(origin ORDER BY time DESC, origin) FILTER (origin IS NOT NULL) AS origin,
           first(destination ORDER BY time DESC, destination) FILTER (destination IS NOT NULL) AS destination
    FROM (SELECT *, origin_airport_iata AS origin, destination_airport_iata AS destination FROM timed_flights)
    WHERE icao_24bit IS NOT NULL
    GROUP BY icao_24bit, id
)
SELECT icao_24bit, id, lead(id) OVER w AS next_id, lead(first_time) OVER w - last_time AS gap_seconds,
       destination AS iata, destination = lead(origin) OVER w AS connected
FROM legs
WINDOW w AS (PARTITION BY icao_24bit ORDER BY first_time, id)
QUALIFY next_id IS NOT NULL
