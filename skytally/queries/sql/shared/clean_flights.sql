-- The landed flights with markers as null.
SELECT known(id) AS id, known(icao_24bit) AS icao_24bit, known(latitude) AS latitude,
       known(longitude) AS longitude, known(heading) AS heading, known(altitude) AS altitude,
       known(ground_speed) AS ground_speed, known(aircraft_code) AS aircraft_code,
       known(registration) AS registration, time, known(origin_airport_iata) AS origin_airport_iata,
       known(destination_airport_iata) AS destination_airport_iata, known(number) AS number,
       known(airline_iata) AS airline_iata, known(on_ground) AS on_ground,
       known(vertical_speed) AS vertical_speed, known(callsign) AS callsign, known(airline_icao) AS airline_icao,
       year, month, day, hour
FROM flights
