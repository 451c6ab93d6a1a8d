WITH heard AS (
    SELECT r.*, known(m.callsign) AS callsign, epoch(date_trunc('second', r.received_at)) AS heard_at
    FROM streamed_reports r
    JOIN decoded_flights m USING (msg_offset)
), contacts AS (
    SELECT *, count(*) FILTER (silence > 600) OVER (PARTITION BY id ORDER BY heard_at) AS contact
    FROM (SELECT *, heard_at - lag(heard_at) OVER (PARTITION BY id ORDER BY heard_at) AS silence FROM heard)
)
SELECT id, max(received_at) OVER c AS last_heard_at, time, callsign, lat AS latitude, lon AS longitude, alt AS altitude
FROM contacts
WINDOW c AS (PARTITION BY id, contact)
QUALIFY row_number() OVER (c ORDER BY time DESC, msg_offset DESC) = 1 AND airborne
    AND max(heard_at) OVER c + 600 < max(heard_at) OVER ()
