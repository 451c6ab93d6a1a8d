SELECT CASE WHEN takeoff THEN origin ELSE destination END AS iata, floor_to(time, 3600) AS hour_start,
       count(*) FILTER (takeoff) AS takeoffs, count(*) FILTER (NOT takeoff) AS landings
FROM routed_movements
WHERE iata IS NOT NULL
GROUP BY ALL
