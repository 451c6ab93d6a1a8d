SELECT msg_offset AS ord, data ->> 'name' AS name, data ->> 'iata' AS iata, data ->> 'icao' AS icao,
       data ->> 'altitude' AS altitude, data ->> 'latitude' AS latitude, data ->> 'longitude' AS longitude
FROM dimension_envelopes
WHERE topic = 'airports'
