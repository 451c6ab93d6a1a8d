WITH dated AS (
    SELECT * EXCLUDE (year, month, day, hour),
           make_timestamp(year, month, day, hour, 0, 0) < TIMESTAMP '2025-01-01 06:00:00' AS expired
    FROM clean_flights
)
SELECT 'live' AS tier, * EXCLUDE (expired), CAST(1 AS BIGINT) AS observations FROM dated WHERE NOT expired
UNION ALL BY NAME
SELECT 'archive' AS tier, * EXCLUDE (expired), count(*) OVER slot AS observations
FROM dated
WHERE expired AND id IS NOT NULL AND time IS NOT NULL
WINDOW slot AS (PARTITION BY id, floor_to(time, 600))
QUALIFY row_number() OVER (
    slot ORDER BY time DESC, icao_24bit, latitude, longitude, heading, altitude, ground_speed, aircraft_code,
                  registration, origin_airport_iata, destination_airport_iata, number, airline_iata, on_ground,
                  vertical_speed, callsign, airline_icao
) = 1
UNION ALL BY NAME
SELECT 'archive' AS tier, count(*) AS observations
FROM dated
WHERE expired AND (id IS NULL OR time IS NULL)
HAVING count(*) > 0
