-- uses: tasks
SELECT * FROM tasks WHERE id <> '' AND sys_updated_on_utc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, sys_updated_on_utc ORDER BY delivery_id DESC) = 1
