-- The split and the answers of aircraft_type_model.
SELECT id, coalesce(right(min(icao_24bit), 1) IN ('0', '1', '2'), false) AS is_test,
       first(aircraft_code ORDER BY time DESC, aircraft_code) FILTER (aircraft_code IS NOT NULL) AS aircraft_code
FROM timed_flights
GROUP BY id
