SELECT cell_degrees, CAST(floor_to(lat, cell_degrees) AS INTEGER) AS south,
       CAST(floor_to(lon, cell_degrees) AS INTEGER) AS west,
       count(*) AS observations, count(DISTINCT id) AS flights, avg(alt) AS mean_altitude
FROM (SELECT *, unnest([1, 4, 16]) AS cell_degrees FROM typed_flights)
WHERE airborne AND abs(lat) <= 90 AND abs(lon) <= 180
GROUP BY ALL
