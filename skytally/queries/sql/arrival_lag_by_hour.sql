SELECT floor_to(arrival, 3600) AS hour_start, count(*) AS messages,
       list_sort(list(arrival - time))[(count(*) + 1) // 2] AS median_lag,
       list_sort(list(arrival - time))[(99 * count(*) + 99) // 100] AS p99_lag,
       max(arrival - time) AS max_lag,
       count(*) FILTER (floor_to(time, 3600) <> floor_to(arrival, 3600)) AS other_hour
FROM (SELECT CAST(epoch(date_trunc('second', received_at)) AS BIGINT) AS arrival, time FROM decoded_flights)
WHERE time IS NOT NULL
GROUP BY hour_start
