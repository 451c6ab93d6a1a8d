WITH candidates AS (
    SELECT r.id, r.time, r.lat, r.lon, r.alt, known(m.callsign) AS callsign
    FROM streamed_reports r
    JOIN decoded_flights m USING (msg_offset)
    WHERE r.recency = 1
)
SELECT id, time, lat AS latitude, lon AS longitude, alt AS altitude, callsign,
       CASE WHEN is_stored THEN 'kept' WHEN count(*) OVER (PARTITION BY id) = 1 THEN 'inserted' ELSE 'updated' END
           AS change
FROM (
    SELECT id, time, lat, lon, alt, callsign, true AS is_stored FROM latest_rows
    UNION ALL
    SELECT *, false FROM candidates
)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY time DESC, is_stored DESC) = 1
