-- The counts that approx_heavy_routes estimates.
SELECT origin_airport_iata, destination_airport_iata, count(*) AS observations
FROM clean_flights
WHERE origin_airport_iata IS NOT NULL AND destination_airport_iata IS NOT NULL
GROUP BY ALL
