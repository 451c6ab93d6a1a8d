-- Each change of a flight's ground state, with the last origin and destination that the flight named.
WITH flagged AS (
    SELECT id, time, airborne, origin_airport_iata AS origin, destination_airport_iata AS destination
    FROM timed_flights
    WHERE airborne IS NOT NULL
), changes AS (
    SELECT id, time, bool_or(airborne) AS takeoff, lag(time) OVER w AS previous_time
    FROM flagged
    GROUP BY id, time
    WINDOW w AS (PARTITION BY id ORDER BY time)
    QUALIFY takeoff <> lag(takeoff) OVER w
), routes AS (
    SELECT id, first(origin ORDER BY time DESC, origin) FILTER (origin IS NOT NULL) AS origin,
           first(destination ORDER BY time DESC, destination) FILTER (destination IS NOT NULL) AS destination
    FROM flagged
    GROUP BY id
)
SELECT * FROM changes JOIN routes USING (id)
