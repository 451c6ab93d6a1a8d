SELECT airline_icao, count(*) AS flights
FROM latest_rows
WHERE airborne AND airline_icao IS NOT NULL
GROUP BY airline_icao
QUALIFY rank() OVER (ORDER BY count(*) DESC) = 1
