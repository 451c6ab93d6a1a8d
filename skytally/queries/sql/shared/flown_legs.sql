-- The flights between two different listed airports.
SELECT DISTINCT id, origin_airport_iata AS src, destination_airport_iata AS dst
FROM clean_flights
WHERE id IS NOT NULL AND src <> dst AND src IN (SELECT iata FROM airports) AND dst IN (SELECT iata FROM airports)
