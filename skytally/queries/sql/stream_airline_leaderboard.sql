SELECT airline_icao, count(*) AS flights, CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS place
FROM streamed_reports
WHERE recency = 1 AND airborne AND airline_icao IS NOT NULL
GROUP BY airline_icao
