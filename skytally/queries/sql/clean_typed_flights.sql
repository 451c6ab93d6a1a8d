SELECT * REPLACE (
    as_number(latitude) AS latitude, as_number(longitude) AS longitude, as_integer(heading) AS heading,
    as_integer(altitude) AS altitude, as_integer(ground_speed) AS ground_speed, CAST(time AS BIGINT) AS time,
    as_integer(on_ground) <> 0 AS on_ground, as_integer(vertical_speed) AS vertical_speed
)
FROM clean_flights
