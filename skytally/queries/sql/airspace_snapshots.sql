SELECT CAST(ceil(time / 900) AS BIGINT) * 900 AS as_of, id, time,
       lat AS latitude, lon AS longitude, alt AS altitude, airborne
FROM timed_flights
WHERE time >= as_of - 300
QUALIFY recency = min(recency) OVER (PARTITION BY as_of, id)
