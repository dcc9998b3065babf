-- uses: order_samples
SELECT device_id, count(*) AS changes, max(recent) AS peak_changes,
       epoch_ms(first(time_ms ORDER BY recent DESC, time_ms)) AS peak_at
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY device_id ORDER BY time_ms RANGE BETWEEN 86399999 PRECEDING AND CURRENT ROW
    ) AS recent
    FROM order_samples
    WHERE down <> was_down
)
GROUP BY device_id
HAVING peak_changes >= 4
