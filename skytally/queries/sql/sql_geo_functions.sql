SELECT f.id, f.time, continent_of(f.lat, f.lon) AS continent, legacy_continent_of(f.lat, f.lon) AS legacy_continent,
       CASE WHEN abs(f.lat) <= 90 AND abs(f.lon) <= 180 AND abs(a.lat) <= 90 AND abs(a.lon) <= 180
            THEN CAST(floor(haversine_km(f.lat, f.lon, a.lat, a.lon)) AS INTEGER) END AS km_to_destination
FROM typed_flights f
LEFT JOIN current_airports a ON a.iata = f.destination_airport_iata
