SELECT *
FROM clean_flights
WHERE make_timestamp(year, month, day, hour, 0, 0) >= TIMESTAMP '2024-12-31 22:00:00'
  AND make_timestamp(year, month, day, hour, 0, 0) < TIMESTAMP '2025-01-01 02:00:00'
