SELECT iso_text(fetched_at) AS envelope_timestamp,
       record ->> 'Name' AS name, record ->> 'Code' AS code, record ->> 'ICAO' AS icao
FROM listed_records
WHERE topic = 'airlines'
