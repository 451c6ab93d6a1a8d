SELECT msg_offset,
       CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
            WHEN envelope IS NULL THEN 'not_json'
            WHEN data IS NULL THEN 'no_data'
            WHEN time IS NULL AND json_type(data -> 'time') <> 'NULL' THEN 'bad_time' END AS reason,
       CAST(coalesce(octet_length(value), 0) AS INTEGER) AS value_bytes
FROM flight_envelopes
JOIN decoded_flights USING (msg_offset)
WHERE reason IS NOT NULL
