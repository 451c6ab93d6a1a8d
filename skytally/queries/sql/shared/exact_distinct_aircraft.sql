-- What approx_distinct_aircraft estimates.
SELECT airline_icao, period, count(*) AS observations, count(DISTINCT icao_24bit) AS aircraft
FROM (SELECT *, unnest(['all', CAST(make_date(year, month, day) AS VARCHAR)]) AS period FROM clean_flights)
WHERE airline_icao IS NOT NULL AND icao_24bit IS NOT NULL
GROUP BY ALL
