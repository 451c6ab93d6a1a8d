SELECT 'airports' AS dimension, iata AS code, count(*) AS row_count,
       count(DISTINCT [name, icao, altitude, latitude, longitude]) AS versions,
       (SELECT count(*) FROM flights WHERE origin_airport_iata = iata)
       + (SELECT count(*) FROM flights
          WHERE destination_airport_iata = iata AND origin_airport_iata IS DISTINCT FROM iata) AS observations
FROM clean_airports
WHERE iata IS NOT NULL
GROUP BY iata
HAVING count(*) > 1
UNION ALL
SELECT 'airlines', icao, count(*), count(DISTINCT [known(name), known(code)]),
       (SELECT count(*) FROM flights WHERE airline_icao = icao)
FROM airlines
WHERE known(icao) IS NOT NULL
GROUP BY icao
HAVING count(*) > 1
