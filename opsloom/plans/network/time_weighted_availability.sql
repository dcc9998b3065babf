-- uses: status
WITH spans AS (
    SELECT device_id, down, sample_at AS since,
           lead(sample_at) OVER (PARTITION BY device_id ORDER BY seq) AS until
    FROM status
), pieces AS (
    SELECT *, epoch_ms(least(until, m + INTERVAL 1 MONTH)) - epoch_ms(greatest(since, m)) AS ms
    FROM (
        SELECT *, unnest(generate_series(
            date_trunc('month', since)::TIMESTAMP, until, INTERVAL 1 MONTH
        )) AS m
        FROM spans
    )
)
SELECT device_id, m::DATE AS month_start, sum(if(down, 0, ms))::BIGINT AS up_ms,
       sum(if(down, ms, 0))::BIGINT AS down_ms, 100 * up_ms / (up_ms + down_ms) AS availability
FROM pieces
WHERE ms > 0
GROUP BY 1, 2
