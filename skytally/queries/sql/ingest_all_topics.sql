WITH landed AS (
    SELECT 'flights' AS table_name, msg_offset, id AS key FROM decoded_flights
    UNION ALL
    SELECT topic, msg_offset,
           data ->> (CASE topic WHEN 'airlines' THEN 'icao' WHEN 'airports' THEN 'iata' ELSE 'zone' END)
    FROM dimension_envelopes
    WHERE topic <> 'flights'
)
SELECT table_name, count(msg_offset) AS row_count, count(msg_offset) - count(key) AS null_keys,
       count(DISTINCT key) AS distinct_keys
FROM (VALUES ('flights'), ('airlines'), ('airports'), ('zones')) t(table_name)
LEFT JOIN landed USING (table_name)
GROUP BY table_name
