WITH RECURSIVE visits AS (
    SELECT DISTINCT id, CAST(floor(lat * 64) AS INTEGER) AS y, CAST(floor(lon * 64) AS INTEGER) AS x
    FROM typed_flights
    WHERE NOT airborne AND id IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
), busy AS (
    SELECT y, x FROM visits GROUP BY y, x HAVING count(*) >= 2
), reached(start, y, x) AS (
    SELECT [y, x], y, x FROM busy
    UNION
    SELECT r.start, b.y, b.x FROM reached r JOIN busy b ON abs(b.y - r.y) <= 1 AND abs(b.x - r.x) <= 1
)
SELECT site[1] AS cell_y, site[2] AS cell_x, count(DISTINCT [y, x]) AS cells, count(DISTINCT id) AS flights
FROM visits
JOIN (SELECT y, x, min(start) AS site FROM reached GROUP BY y, x) USING (y, x)
GROUP BY site
