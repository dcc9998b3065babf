-- uses: task_versions
SELECT from_group, to_group, count(*) AS moves, count(DISTINCT id) AS tasks,
       count(*) FILTER (visit > 1) AS "returns"
FROM (
    SELECT id, group_name AS to_group,
           lag(group_name) OVER (PARTITION BY id ORDER BY sys_updated_on_utc) AS from_group,
           row_number() OVER (PARTITION BY id, group_name ORDER BY sys_updated_on_utc) AS visit
    FROM task_versions
    WHERE group_name IS NOT NULL
)
WHERE from_group <> to_group
GROUP BY 1, 2
