SELECT airline_icao, count(id) AS count
FROM typed_flights
WHERE airborne AND airline_icao IS NOT NULL
GROUP BY airline_icao
QUALIFY rank() OVER (ORDER BY count DESC) = 1
