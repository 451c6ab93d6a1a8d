WITH RECURSIVE links AS (
    SELECT src, dst FROM flown_legs UNION SELECT dst, src FROM flown_legs
), reached(start, iata) AS (
    SELECT src, src FROM links GROUP BY src HAVING src < min(dst)
    UNION
    SELECT start, dst FROM reached JOIN links ON src = iata WHERE dst > start
)
SELECT iata, min(start) AS component, count(*) OVER (PARTITION BY min(start)) AS airports FROM reached GROUP BY iata
