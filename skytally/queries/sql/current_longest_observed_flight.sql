SELECT id, callsign, first_time, last_time, last_time - first_time AS span_seconds
FROM latest_rows
JOIN (SELECT id, min(time) AS first_time, max(time) AS last_time FROM timed_flights GROUP BY id) USING (id)
WHERE airborne
ORDER BY span_seconds DESC, id
LIMIT 1
