SELECT icao_24bit, count(*) AS registrations, CAST(sum(n) AS BIGINT) AS observations,
       first(registration ORDER BY n DESC, registration) AS main_registration, max(n) / sum(n) AS main_share
FROM (SELECT icao_24bit, registration, count(*) AS n FROM clean_flights GROUP BY ALL)
WHERE icao_24bit IS NOT NULL AND registration IS NOT NULL
GROUP BY icao_24bit
HAVING count(*) > 1
