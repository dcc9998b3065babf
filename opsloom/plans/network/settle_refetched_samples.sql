-- uses: explode_samples
WITH cells AS (
    SELECT *, cells[list_position(datapoints, metric)] AS cell
    FROM (SELECT *, unnest(list_distinct(datapoints)) AS metric FROM explode_samples)
), readings AS (
    SELECT instance_id, metric, time_ms, list(
        CASE WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
              AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END
        ORDER BY page_id, position
    ) AS sent
    FROM cells
    GROUP BY 1, 2, 3
)
SELECT instance_id, metric, date_trunc('month', epoch_ms(time_ms))::DATE AS month_start,
       sum(len(sent))::BIGINT AS delivered, count(*) AS kept,
       count(*) FILTER (len([x FOR x IN sent IF x IS DISTINCT FROM sent[-1]]) > 0) AS corrected,
       sum(list_sum(sent)) AS delivered_total, sum(sent[-1]) AS kept_total
FROM readings
GROUP BY 1, 2, 3
