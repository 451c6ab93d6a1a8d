SELECT *, CASE WHEN json_type(envelope -> 'data') = 'OBJECT' THEN envelope -> 'data' END AS data,
       TRY_CAST(envelope ->> 'timestamp' AS TIMESTAMP) AS published_at
FROM (SELECT *, TRY_CAST(TRY(decode(value)) AS JSON) AS envelope FROM reference_messages)
