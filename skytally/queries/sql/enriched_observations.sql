SELECT f.id, f.time, a.name AS airline_name, o.name AS origin_name, d.name AS destination_name,
       o.continent AS origin_continent, d.continent AS destination_continent,
       CAST(floor(haversine_km(o.lat, o.lon, d.lat, d.lon)) AS INTEGER) AS route_km,
       o.continent = d.continent AS regional
FROM typed_flights f
LEFT JOIN current_airlines a ON a.icao = f.airline_icao
LEFT JOIN placed_airports o ON o.iata = f.origin_airport_iata
LEFT JOIN placed_airports d ON d.iata = f.destination_airport_iata
