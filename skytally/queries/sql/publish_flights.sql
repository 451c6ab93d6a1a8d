SELECT iso_text(fetched_at) AS envelope_timestamp, id, icao_24bit, latitude, longitude, heading, altitude,
       ground_speed, aircraft_code, registration, time, origin_airport_iata, destination_airport_iata, number,
       airline_iata, on_ground, vertical_speed, callsign, airline_icao
FROM polled_records
