SELECT window_start, continent, count(*) AS observations, count(DISTINCT id) AS flights
FROM (
    SELECT id, continent, floor_to(time, 300) - unnest([0, 300, 600]) AS window_start
    FROM (SELECT id, time, continent_of(r.lat, r.lon) AS continent FROM streamed_reports r WHERE airborne)
)
GROUP BY window_start, continent
