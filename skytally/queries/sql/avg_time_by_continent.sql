SELECT continent, avg(time) AS average_time
FROM (SELECT time, legacy_continent_of(f.lat, f.lon) AS continent FROM typed_flights f)
GROUP BY continent
