SELECT * EXCLUDE (year, month, day, hour, lat, lon, alt, airborne, recency) REPLACE (CAST(time AS INTEGER) AS time)
FROM latest_rows
