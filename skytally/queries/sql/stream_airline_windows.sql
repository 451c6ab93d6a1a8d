SELECT floor_to(time, 300) AS window_start, airline_icao, count(*) AS observations,
       count(*) FILTER (r.airborne) AS airborne
FROM streamed_reports r
WHERE epoch(date_trunc('second', received_at)) - time <= 600
GROUP BY window_start, airline_icao
