SELECT * FROM grounded_routes r ORDER BY time DESC NULLS LAST, r LIMIT 1
