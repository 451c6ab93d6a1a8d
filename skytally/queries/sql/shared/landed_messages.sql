SELECT *, CAST(year(received_at) AS INTEGER) AS year, CAST(month(received_at) AS INTEGER) AS month,
       CAST(day(received_at) AS INTEGER) AS day, CAST(hour(received_at) AS INTEGER) AS hour
FROM decoded_flights
