SELECT 'busiest_airline' AS question, airline_icao AS subject, CAST(NULL AS VARCHAR) AS detail,
       CAST(count AS DOUBLE) AS value
FROM busiest_airline
UNION ALL SELECT 'top_regional_airline', origin_continent, airline_iata, flight_count FROM top_regional_airline
UNION ALL SELECT 'longest_route', id, NULL, distance FROM longest_route
UNION ALL SELECT 'latest_grounded_flight', id, NULL, time FROM latest_grounded_flight
UNION ALL SELECT 'avg_distance_by_continent', origin_continent, NULL, avg_distance_km FROM avg_distance_by_continent
UNION ALL SELECT 'avg_time_by_continent', continent, NULL, average_time FROM avg_time_by_continent
UNION ALL SELECT 'busiest_aircraft', aircraft_code, NULL, count FROM busiest_aircraft
UNION ALL SELECT 'top_three_aircraft_by_airline', airline_iata, aircraft_code, count FROM top_three_aircraft_by_airline
