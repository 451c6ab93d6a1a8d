SELECT continent, count(*) AS flights, avg(span) AS avg_span_seconds
FROM (SELECT id, continent_of(f.lat, f.lon) AS continent FROM latest_rows f)
JOIN (SELECT id, max(time) - min(time) AS span FROM timed_flights GROUP BY id) USING (id)
GROUP BY continent
