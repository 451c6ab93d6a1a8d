WITH labelled AS (
    SELECT id, time, continent_of(p.lat, p.lon) AS continent FROM track_points p
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY time)
              - row_number() OVER (PARTITION BY id, continent ORDER BY time) AS island
    FROM labelled
)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY min(time)) AS INTEGER) AS visit, continent,
       min(time) AS first_time, max(time) AS last_time, count(*) AS points
FROM islands
GROUP BY id, continent, island
