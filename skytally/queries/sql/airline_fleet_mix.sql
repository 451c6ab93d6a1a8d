SELECT airline_icao, aircraft_code, a.name AS airline_name, aircraft, flights,
       aircraft / sum(aircraft) OVER (PARTITION BY airline_icao) AS share
FROM (
    SELECT airline_icao, aircraft_code, count(DISTINCT registration) AS aircraft, count(DISTINCT id) AS flights
    FROM clean_flights
    WHERE airline_icao IS NOT NULL AND aircraft_code IS NOT NULL AND registration IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN current_airlines a ON a.icao = airline_icao
