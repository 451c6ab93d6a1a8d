-- `envelope` is null unless the value is a JSON object, and `data` unless that is one too.
SELECT *, CASE WHEN json_type(envelope -> 'data') = 'OBJECT' THEN envelope -> 'data' END AS data
FROM (
    SELECT *, CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS envelope
    FROM (SELECT *, TRY_CAST(TRY(decode(value)) AS JSON) AS parsed FROM flight_messages)
)
