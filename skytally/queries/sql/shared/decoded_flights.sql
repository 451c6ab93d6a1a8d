-- Every flight message with the 18 fields as they land.
SELECT msg_offset, received_at,
       data ->> 'id' AS id, data ->> 'icao_24bit' AS icao_24bit, data ->> 'latitude' AS latitude,
       data ->> 'longitude' AS longitude, data ->> 'heading' AS heading, data ->> 'altitude' AS altitude,
       data ->> 'ground_speed' AS ground_speed, data ->> 'aircraft_code' AS aircraft_code,
       data ->> 'registration' AS registration,
       CASE WHEN json_type(data -> 'time') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(data ->> 'time' AS INT) END AS time,
       data ->> 'origin_airport_iata' AS origin_airport_iata,
       data ->> 'destination_airport_iata' AS destination_airport_iata, data ->> 'number' AS number,
       data ->> 'airline_iata' AS airline_iata, data ->> 'on_ground' AS on_ground,
       data ->> 'vertical_speed' AS vertical_speed, data ->> 'callsign' AS callsign,
       data ->> 'airline_icao' AS airline_icao
FROM flight_envelopes
