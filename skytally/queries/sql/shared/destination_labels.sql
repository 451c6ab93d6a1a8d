-- The split and the answers of destination_model.
SELECT id, right(id, 1) IN ('0', '1', '2') AS is_test,
       first(code ORDER BY time DESC, code) FILTER (code IS NOT NULL) AS destination
FROM (SELECT id, time, destination_airport_iata AS code FROM timed_flights)
GROUP BY id
