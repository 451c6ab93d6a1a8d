WITH boxed AS (
    SELECT id, floor_to(time, 3600) AS hour_start,
           (SELECT min(ord) FROM zone_boxes WHERE lon BETWEEN tl_x AND br_x AND lat BETWEEN br_y AND tl_y) AS ord
    FROM timed_flights
    WHERE airborne
)
SELECT CASE grouping(zone, subzone) WHEN 0 THEN 'subzone' WHEN 1 THEN 'zone' ELSE 'all' END AS level,
       hour_start, zone, subzone, count(*) AS observations, count(DISTINCT id) AS flights
FROM boxed
LEFT JOIN zones USING (ord)
GROUP BY hour_start, ROLLUP (zone, subzone)
