-- The rows with an id and a time. `recency` is 1 for a flight's latest row.
SELECT *, row_number() OVER (
    PARTITION BY id
    ORDER BY time DESC, icao_24bit, latitude, longitude, heading, altitude, ground_speed, aircraft_code,
             registration, origin_airport_iata, destination_airport_iata, number, airline_iata, on_ground,
             vertical_speed, callsign, airline_icao
) AS recency
FROM typed_flights
WHERE id IS NOT NULL AND time IS NOT NULL
