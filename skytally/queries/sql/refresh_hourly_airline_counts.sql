SELECT floor_to(time, 3600) AS hour_start, airline_icao, count(*) AS observations, count(DISTINCT id) AS flights
FROM clean_flights
WHERE time IS NOT NULL
GROUP BY ALL
