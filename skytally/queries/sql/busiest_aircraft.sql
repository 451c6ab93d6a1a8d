SELECT aircraft_code, count(id) AS count
FROM typed_flights
WHERE airborne
GROUP BY aircraft_code
ORDER BY count DESC, aircraft_code NULLS LAST
LIMIT 1
