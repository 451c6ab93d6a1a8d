-- Grounded observations with every combination of their airports' rows that can be measured.
SELECT f.* EXCLUDE (year, month, day, hour),
       o.iata AS origin_iata, o.latitude AS origin_latitude, o.longitude AS origin_longitude,
       d.iata AS destination_iata, d.latitude AS destination_latitude, d.longitude AS destination_longitude,
       CAST(floor(haversine_km(o.lat, o.lon, d.lat, d.lon)) AS INTEGER) AS distance
FROM clean_flights f
JOIN clean_airports o ON o.iata = f.origin_airport_iata
JOIN clean_airports d ON d.iata = f.destination_airport_iata
WHERE f.on_ground <> '0' AND distance IS NOT NULL
