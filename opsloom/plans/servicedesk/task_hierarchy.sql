-- uses: current_tasks
WITH RECURSIVE below AS (
    SELECT id, id AS root_id, 0 AS depth
    FROM current_tasks
    WHERE coalesce(parent.value, '') NOT IN (SELECT id FROM current_tasks)
    UNION ALL
    SELECT t.id, root_id, depth + 1 FROM below b JOIN current_tasks t ON t.parent.value = b.id
)
SELECT id AS sys_id, root_id, depth, family_size, root_id IS NULL AS in_loop
FROM current_tasks
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY root_id) AS family_size FROM below) USING (id)
