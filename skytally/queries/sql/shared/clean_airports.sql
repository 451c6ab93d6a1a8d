-- Every published airport row with markers as null.
SELECT ord, known(name) AS name, known(iata) AS iata, known(icao) AS icao, known(altitude) AS altitude,
       known(latitude) AS latitude, known(longitude) AS longitude,
       as_number(a.latitude) AS lat, as_number(a.longitude) AS lon
FROM airports a
