-- The flight messages with an id and a time. `recency` is 1 for a flight's newest message.
SELECT msg_offset, received_at, id, CAST(time AS BIGINT) AS time, known(airline_icao) AS airline_icao,
       as_number(latitude) AS lat, as_number(longitude) AS lon, as_number(altitude) AS alt,
       as_integer(on_ground) = 0 AS airborne,
       row_number() OVER (PARTITION BY id ORDER BY time DESC, msg_offset DESC) AS recency
FROM decoded_flights
WHERE known(id) IS NOT NULL AND time IS NOT NULL
