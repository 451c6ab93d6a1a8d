-- The values whose quantiles approx_speed_quantiles estimates.
SELECT aircraft_code, measure, list(value ORDER BY value) AS sorted_values
FROM (
    SELECT aircraft_code, alt AS altitude, as_number(ground_speed) AS ground_speed
    FROM typed_flights
    WHERE airborne AND aircraft_code IS NOT NULL
)
UNPIVOT (value FOR measure IN (altitude, ground_speed))
GROUP BY ALL
