WITH objects AS (
    SELECT 'flights' AS topic, msg_offset, data FROM flight_envelopes WHERE data IS NOT NULL
    UNION ALL
    SELECT topic, msg_offset, data FROM dimension_envelopes
    WHERE data IS NOT NULL AND topic IN ('airlines', 'airports', 'zones')
), declared_fields AS (
    SELECT table_name AS topic, column_name AS field
    FROM information_schema.columns
    WHERE table_name IN ('flights', 'airlines', 'airports', 'zones')
      AND column_name NOT IN ('ord', 'year', 'month', 'day', 'hour')
), members AS (
    SELECT topic, msg_offset, m.key AS field, arg_max(m.type, m.id) AS kind
    FROM objects, json_each(data) m
    GROUP BY ALL
), expected AS (
    SELECT topic, msg_offset, field, true AS listed FROM objects JOIN declared_fields USING (topic)
)
SELECT topic, field,
       CASE WHEN kind IS NULL THEN 'absent' WHEN kind LIKE '%INT' THEN 'integer' WHEN kind = 'DOUBLE' THEN 'decimal'
            WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END AS json_type,
       coalesce(listed, false) AS declared, count(*) AS messages,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM members
FULL JOIN expected USING (topic, msg_offset, field)
GROUP BY ALL
