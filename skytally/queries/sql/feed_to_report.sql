SELECT airline_icao, count(known(id)) AS count, (SELECT count(*) FROM polled_records) AS landed_rows
FROM polled_records
WHERE on_ground = 0 AND known(airline_icao) IS NOT NULL
GROUP BY airline_icao
QUALIFY rank() OVER (ORDER BY count DESC) = 1
