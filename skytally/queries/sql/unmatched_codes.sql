SELECT field, code, count(*) AS observations, count(DISTINCT id) AS flights
FROM (
    SELECT 'origin_airport_iata' AS field, origin_airport_iata AS code, id
    FROM clean_flights ANTI JOIN airports ON iata = origin_airport_iata
    UNION ALL
    SELECT 'destination_airport_iata', destination_airport_iata, id
    FROM clean_flights ANTI JOIN airports ON iata = destination_airport_iata
    UNION ALL
    SELECT 'airline_iata', airline_iata, id FROM clean_flights ANTI JOIN airlines ON code = airline_iata
    UNION ALL
    SELECT 'airline_icao', airline_icao, id FROM clean_flights ANTI JOIN airlines ON icao = airline_icao
    UNION ALL
    SELECT 'aircraft_code', aircraft_code, id FROM clean_flights ANTI JOIN aircraft_types USING (aircraft_code)
)
WHERE code IS NOT NULL
GROUP BY field, code
