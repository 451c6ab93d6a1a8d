SELECT country, CAST(row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, aircraft_code) AS INT) AS place,
       aircraft_code, count(*) AS flights
FROM latest_rows
JOIN airline_countries USING (airline_icao)
WHERE known(country) IS NOT NULL AND aircraft_code IS NOT NULL
GROUP BY country, aircraft_code
QUALIFY place <= 3
