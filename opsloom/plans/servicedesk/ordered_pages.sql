-- uses: current_tasks
SELECT id AS sys_id, sys_created_on_utc AS created_at,
       row_number() OVER (ORDER BY sys_created_on_utc NULLS LAST, id) - 1 AS row_offset,
       row_offset // 20000 * 20000 AS page_offset
FROM current_tasks
