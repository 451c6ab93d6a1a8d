-- One valid position per flight and time.
SELECT id, time, lat, lon
FROM typed_flights
WHERE id IS NOT NULL AND time IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
QUALIFY row_number() OVER (PARTITION BY id, time ORDER BY lat, lon) = 1
