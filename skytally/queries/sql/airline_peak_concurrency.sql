WITH intervals AS (
    SELECT airline_icao, id, min(time) AS first_time, max(time) AS last_time
    FROM timed_flights
    WHERE airborne AND airline_icao IS NOT NULL
    GROUP BY airline_icao, id
), at_each_start AS (
    SELECT a.airline_icao, a.id, a.first_time, count(*) AS aloft
    FROM intervals a
    JOIN intervals b ON b.airline_icao = a.airline_icao AND a.first_time BETWEEN b.first_time AND b.last_time
    GROUP BY ALL
)
SELECT airline_icao, count(*) AS flights, max(aloft) AS peak,
       first(first_time ORDER BY aloft DESC, first_time) AS peak_time
FROM at_each_start
GROUP BY airline_icao
