-- The clean flights with some fields also as numbers.
SELECT * REPLACE (CAST(time AS BIGINT) AS time),
       as_number(latitude) AS lat, as_number(longitude) AS lon, as_number(altitude) AS alt,
       as_integer(on_ground) = 0 AS airborne
FROM clean_flights
