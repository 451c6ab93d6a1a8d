SELECT id, time, CASE WHEN flying THEN 'takeoff' ELSE 'landing' END AS event, lag(time) OVER w AS previous_time
FROM (SELECT id, time, bool_or(airborne) AS flying FROM streamed_reports WHERE airborne IS NOT NULL GROUP BY id, time)
WINDOW w AS (PARTITION BY id ORDER BY time)
QUALIFY flying <> lag(flying) OVER w
