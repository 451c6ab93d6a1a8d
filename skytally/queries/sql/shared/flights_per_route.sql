-- The weighted edges of airport_pagerank.
SELECT src, dst, count(*) AS flights FROM flown_legs GROUP BY ALL
