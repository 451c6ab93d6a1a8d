SELECT * EXCLUDE (msg_offset, received_at) FROM landed_messages
