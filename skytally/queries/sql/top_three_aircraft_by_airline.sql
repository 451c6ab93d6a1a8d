SELECT airline_iata, aircraft_code, count(id) AS count
FROM clean_flights
GROUP BY airline_iata, aircraft_code
QUALIFY row_number() OVER (PARTITION BY airline_iata ORDER BY count DESC, aircraft_code NULLS LAST) <= 3
