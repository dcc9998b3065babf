-- uses: current_timers, current_tasks
SELECT s.id AS sys_id, nullif(sla.display_value, '') AS sla_name,
       planned_end_time_utc AT TIME ZONE 'UTC' AT TIME ZONE 'Australia/Sydney' AS due_aest,
       date_diff('second', planned_end_time_utc, TIMESTAMP '2024-05-10') AS overdue_seconds,
       nullif(number.value, '') AS task_number, nullif(state.value, '') AS task_state,
       group_name AS assignment_group
FROM current_timers s LEFT JOIN current_tasks t ON t.id = s.task.value
WHERE stage.value = 'in_progress' AND planned_end_time_utc < TIMESTAMP '2024-05-10 02:00:00'
