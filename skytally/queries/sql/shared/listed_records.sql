-- The objects in the responses that are JSON arrays.
SELECT *
FROM (
    SELECT response_id, topic, fetched_at, unnest(json_extract(TRY_CAST(body AS JSON), '$[*]')) AS record
    FROM reference_responses
    WHERE topic IN ('airlines', 'airports')
)
WHERE json_type(record) = 'OBJECT'
