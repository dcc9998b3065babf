-- uses: tasks
SELECT * FROM tasks WHERE id <> ''
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY sys_updated_on_utc DESC NULLS LAST, delivery_id DESC
) = 1
