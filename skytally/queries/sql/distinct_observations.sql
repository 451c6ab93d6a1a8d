SELECT * EXCLUDE (year, month, day, hour), count(*) AS copies FROM clean_flights GROUP BY ALL
