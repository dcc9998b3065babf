-- uses: current_users, assignee_workload
WITH RECURSIVE teams AS (
    SELECT id AS head, id AS member, manager.value AS boss FROM current_users
    UNION
    SELECT head, u.id, u.manager.value FROM teams JOIN current_users u ON u.manager.value = member
)
SELECT head AS user_id, count(*) FILTER (boss = head AND member <> head) AS direct_reports,
       count(*) - 1 AS all_reports, coalesce(sum(open_tasks), 0)::BIGINT AS team_open_tasks
FROM teams LEFT JOIN assignee_workload w ON w.user_id = member
GROUP BY head
