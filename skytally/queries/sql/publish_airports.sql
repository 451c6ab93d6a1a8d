SELECT iso_text(fetched_at) AS envelope_timestamp,
       record ->> 'name' AS name, record ->> 'iata' AS iata, record ->> 'icao' AS icao,
       record ->> 'altitude' AS altitude, record ->> 'latitude' AS latitude, record ->> 'longitude' AS longitude
FROM listed_records
WHERE topic = 'airports'
