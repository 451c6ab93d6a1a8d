SELECT poll_id, fetched_at, record.*
FROM (SELECT poll_id, fetched_at, unnest(records) AS record FROM flight_polls)
WHERE record IS NOT NULL
