SELECT id, time, callsign, origin_airport_iata, destination_airport_iata,
       CAST(floor(haversine_km(o.lat, o.lon, d.lat, d.lon)) AS INTEGER) AS distance
FROM latest_rows f
JOIN current_airports o ON o.iata = f.origin_airport_iata
JOIN current_airports d ON d.iata = f.destination_airport_iata
WHERE f.airborne AND distance IS NOT NULL
ORDER BY distance DESC, id
LIMIT 1
