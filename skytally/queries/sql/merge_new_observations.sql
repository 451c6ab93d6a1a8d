SELECT * EXCLUDE (msg_offset, received_at)
FROM landed_messages m
WHERE known(id) IS NOT NULL AND time IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM flights f WHERE f.id = m.id AND f.time = m.time)
QUALIFY msg_offset = min(msg_offset) OVER (PARTITION BY id, time)
