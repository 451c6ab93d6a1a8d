WITH by_airline AS (
    SELECT origin_airport_iata, destination_airport_iata, airline_icao, count(*) AS n
    FROM latest_rows
    WHERE origin_airport_iata IS NOT NULL AND destination_airport_iata IS NOT NULL
    GROUP BY ALL
), routes AS (
    SELECT origin_airport_iata, destination_airport_iata, CAST(sum(n) AS BIGINT) AS flights,
           count(airline_icao) AS airlines,
           first(airline_icao ORDER BY n DESC, airline_icao) FILTER (airline_icao IS NOT NULL) AS top_airline
    FROM by_airline
    GROUP BY ALL
)
SELECT r.*, CAST(floor(haversine_km(o.lat, o.lon, d.lat, d.lon)) AS INTEGER) AS route_km
FROM routes r
LEFT JOIN current_airports o ON o.iata = r.origin_airport_iata
LEFT JOIN current_airports d ON d.iata = r.destination_airport_iata
