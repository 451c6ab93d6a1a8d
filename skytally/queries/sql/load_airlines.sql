SELECT msg_offset AS ord, data ->> 'name' AS name, data ->> 'code' AS code, data ->> 'icao' AS icao
FROM dimension_envelopes
WHERE topic = 'airlines'
