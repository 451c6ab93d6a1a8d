SELECT * FROM clean_airports WHERE iata IS NOT NULL QUALIFY ord = max(ord) OVER (PARTITION BY iata)
