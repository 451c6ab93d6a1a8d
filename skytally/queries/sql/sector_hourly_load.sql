SELECT sector_id, floor_to(time, 3600) AS hour_start, count(*) AS observations, count(DISTINCT id) AS flights
FROM timed_flights
JOIN sectors ON lon BETWEEN tl_x AND br_x AND lat BETWEEN br_y AND tl_y
WHERE airborne AND isfinite(tl_x) AND isfinite(br_x) AND isfinite(br_y) AND isfinite(tl_y)
GROUP BY ALL
