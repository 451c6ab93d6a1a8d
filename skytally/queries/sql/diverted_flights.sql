SELECT f.id, f.time, f.destination_airport_iata,
       CAST(floor(haversine_km(f.lat, f.lon, a.lat, a.lon)) AS INTEGER) AS km_off
FROM latest_rows f
JOIN current_airports a ON a.iata = f.destination_airport_iata
WHERE NOT f.airborne AND abs(f.lat) <= 90 AND abs(f.lon) <= 180 AND km_off >= 50
  AND EXISTS (SELECT 1 FROM timed_flights e WHERE e.id = f.id AND e.time < f.time AND e.airborne)
