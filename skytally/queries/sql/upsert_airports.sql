WITH before AS (
    SELECT iata, name, icao, altitude, latitude, longitude FROM current_airports
), decoded AS (
    SELECT msg_offset, published_at, data ->> 'iata' AS iata, data ->> 'name' AS name, data ->> 'icao' AS icao,
           data ->> 'altitude' AS altitude, data ->> 'latitude' AS latitude, data ->> 'longitude' AS longitude
    FROM dimension_envelopes
    WHERE topic = 'airports'
), winners AS (
    SELECT iata, known(name) AS name, known(icao) AS icao, known(altitude) AS altitude,
           known(latitude) AS latitude, known(longitude) AS longitude
    FROM decoded
    WHERE known(iata) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY iata ORDER BY published_at DESC NULLS LAST, msg_offset DESC) = 1
), changed AS (
    SELECT * FROM winners EXCEPT SELECT * FROM before
)
SELECT *, CASE WHEN iata IN (SELECT iata FROM before) THEN 'updated' ELSE 'inserted' END AS change FROM changed
UNION ALL
SELECT *, 'kept' FROM before WHERE iata NOT IN (SELECT iata FROM changed)
