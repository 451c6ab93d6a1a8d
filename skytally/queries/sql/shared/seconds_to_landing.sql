-- The split and the answers of time_to_landing_model.
WITH landings AS (
    SELECT id, min(time) AS landing
    FROM timed_flights f
    WHERE NOT airborne AND time > (SELECT max(time) FROM timed_flights WHERE id = f.id AND airborne)
    GROUP BY id
)
SELECT DISTINCT id, time, right(id, 1) IN ('0', '1', '2') AS is_test, landing - time AS actual_seconds
FROM timed_flights
JOIN landings USING (id)
WHERE airborne
