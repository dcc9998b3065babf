-- uses: explode_samples
WITH steps AS (
    SELECT instance_id, time_ms,
           time_ms - lag(time_ms) OVER (PARTITION BY instance_id ORDER BY time_ms) AS gap_ms
    FROM (SELECT DISTINCT instance_id, time_ms FROM explode_samples)
    QUALIFY gap_ms IS NOT NULL
), usual AS (
    SELECT instance_id, list(gap_ms ORDER BY gap_ms)[(count(*) + 1) // 2] AS usual_ms
    FROM steps
    GROUP BY instance_id
)
SELECT instance_id, epoch_ms(time_ms - gap_ms) AS gap_start, epoch_ms(time_ms) AS gap_end, gap_ms,
       usual_ms
FROM steps JOIN usual USING (instance_id)
WHERE gap_ms > 3 * usual_ms
