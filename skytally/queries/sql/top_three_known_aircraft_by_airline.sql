SELECT airline_iata, aircraft_code, count(id) AS count
FROM clean_flights
WHERE airline_iata IS NOT NULL AND aircraft_code IS NOT NULL
GROUP BY airline_iata, aircraft_code
QUALIFY row_number() OVER (PARTITION BY airline_iata ORDER BY count DESC, aircraft_code) <= 3
ORDER BY airline_iata DESC
