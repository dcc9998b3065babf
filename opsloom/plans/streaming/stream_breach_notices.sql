-- uses: timers, tasks
SELECT DISTINCT s.id AS sla_id, t.id AS task_id, assigned_to.value AS assigned_to
FROM timers s JOIN tasks t ON t.id = s.task.value
WHERE has_breached.value = 'true' AND s.id <> '' AND t.id <> '' AND t.assigned_to.value <> ''
  AND abs(date_diff('second', s.sys_updated_on_utc, t.sys_updated_on_utc)) <= 86400
