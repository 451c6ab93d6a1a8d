SELECT id, time, nearest.iata, nearest.km
FROM (
    SELECT id, time, min({'km': haversine_km(p.lat, p.lon, a.lat, a.lon), 'iata': a.iata}) AS nearest
    FROM track_points p
    LEFT JOIN current_airports a ON abs(a.lat) <= 90 AND abs(a.lon) <= 180
    GROUP BY id, time
)
