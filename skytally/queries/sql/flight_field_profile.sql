WITH fields(field, is_numeric) AS (
    VALUES ('id', false), ('icao_24bit', false), ('latitude', true), ('longitude', true), ('heading', true),
           ('altitude', true), ('ground_speed', true), ('aircraft_code', false), ('registration', false),
           ('time', false), ('origin_airport_iata', false), ('destination_airport_iata', false), ('number', false),
           ('airline_iata', false), ('on_ground', true), ('vertical_speed', true), ('callsign', false),
           ('airline_icao', false)
), cells AS (
    SELECT field, text, known(text) AS real_value
    FROM (SELECT CAST(COLUMNS(* EXCLUDE (year, month, day, hour)) AS VARCHAR) FROM flights)
    UNPIVOT (text FOR field IN (COLUMNS(*)))
)
SELECT field, (SELECT count(*) FROM flights) - count(text) AS nulls, count(text) - count(real_value) AS markers,
       count(DISTINCT real_value) AS distinct_values, CAST(max(length(real_value)) AS INTEGER) AS max_length,
       CASE WHEN is_numeric THEN count(real_value) - count(as_number(real_value)) END AS not_numeric
FROM fields
LEFT JOIN cells USING (field)
GROUP BY field, is_numeric
