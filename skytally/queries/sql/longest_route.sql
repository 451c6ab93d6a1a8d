SELECT * FROM grounded_routes r ORDER BY distance DESC, id NULLS LAST, time NULLS LAST, r LIMIT 1
