SELECT manufacturer, count(*) AS flights
FROM latest_rows
JOIN aircraft_types USING (aircraft_code)
WHERE airborne AND known(manufacturer) IS NOT NULL
GROUP BY manufacturer
ORDER BY count(*) DESC, manufacturer
LIMIT 1
