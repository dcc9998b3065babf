WITH deliveries AS (
    SELECT delivery_id, sys_id.value AS sys_id, sys_updated_on.value AS sys_updated_on_value,
           closed_at.display_value AS closed_at_display_value
    FROM task_records
)
SELECT 'updated_week' AS lookup, * FROM deliveries
WHERE sys_updated_on_value >= '2024-04-01' AND sys_updated_on_value < '2024-04-08'
UNION ALL
SELECT 'closed_day', * FROM deliveries WHERE starts_with(closed_at_display_value, '17-04-2024')
