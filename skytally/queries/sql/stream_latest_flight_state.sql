SELECT id, time, msg_offset, lat AS latitude, lon AS longitude, alt AS altitude, airborne
FROM streamed_reports
WHERE recency = 1
