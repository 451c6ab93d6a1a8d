SELECT 'flights' AS topic, p.poll_id AS source_id, iso_text(p.fetched_at) AS envelope_timestamp,
       count(r.poll_id) AS messages
FROM flight_polls p
LEFT JOIN polled_records r ON r.poll_id = p.poll_id
GROUP BY ALL
UNION ALL
SELECT topic, r.response_id, iso_text(fetched_at), count(m.response_id)
FROM reference_responses r
LEFT JOIN (SELECT response_id FROM listed_records UNION ALL SELECT response_id FROM flattened_zones) m
    ON m.response_id = r.response_id
WHERE topic IN ('airlines', 'airports', 'zones')
GROUP BY ALL
