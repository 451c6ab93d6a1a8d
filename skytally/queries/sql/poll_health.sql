SELECT *, coalesce(gap_micros > 120000000, false) AS after_pause
FROM (
    SELECT polled_at, count(*) AS messages, count(DISTINCT known(id)) AS flights,
           epoch_us(polled_at) - lag(epoch_us(polled_at)) OVER (ORDER BY polled_at) AS gap_micros
    FROM (
        SELECT TRY_CAST(envelope ->> 'timestamp' AS TIMESTAMP) AS polled_at, data ->> 'id' AS id
        FROM flight_envelopes
    )
    WHERE polled_at IS NOT NULL
    GROUP BY polled_at
)
