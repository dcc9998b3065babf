-- uses: current_tasks, current_users
SELECT assigned_to.value AS user_id, u.user_name.value AS user_name,
       CASE WHEN u.id IS NULL THEN 'unknown' WHEN active.value = 'true' THEN 'active'
            ELSE 'inactive' END AS user_status,
       count(*) AS open_tasks, count(*) FILTER (priority.value IN ('1', '2')) AS urgent_tasks,
       min(opened_at_utc) AS oldest_opened_at
FROM current_tasks t LEFT JOIN current_users u ON u.id = assigned_to.value
WHERE state.value IN ('1', '2', '3') AND assigned_to.value <> ''
GROUP BY 1, 2, 3
