-- uses: tasks, timers
-- Every delivery with the reason for which its typed table refuses it, if it does.
WITH deliveries(table_name, delivery_id, polled_at, sys_id, label, amount, raw_time, time) AS (
    SELECT 'task', delivery_id, polled_at, nullif(id, ''), short_description.value, priority.value,
           sys_updated_on.value, sys_updated_on_utc
    FROM tasks
    UNION ALL
    SELECT 'task_sla', delivery_id, polled_at, nullif(id, ''), sla.display_value, percentage.value,
           sys_updated_on.value, sys_updated_on_utc
    FROM timers
), checked AS (
    SELECT *, CASE
        WHEN length(sys_id) > 190 OR length(label) > 190 THEN 'truncation'
        WHEN sys_id IS NULL OR raw_time <> '' AND time IS NULL OR amount <> '' AND NOT (
            regexp_full_match(amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND coalesce(isfinite(try_cast(amount AS DOUBLE)), false)
        ) THEN 'other'
    END AS flaw
    FROM deliveries
)
SELECT *, coalesce(flaw, CASE
    WHEN delivery_id > min(delivery_id) FILTER (flaw IS NULL) OVER (PARTITION BY table_name, sys_id)
    THEN 'duplicate_key'
END) AS reject_reason
FROM checked
