-- uses: current_timers, current_tasks
SELECT date_trunc('month', end_time_utc AT TIME ZONE 'UTC' AT TIME ZONE 'Australia/Sydney')::DATE
           AS month_start,
       group_name AS assignment_group, nullif(sla.display_value, '') AS sla_name,
       count(*) AS timers, count(*) FILTER (has_breached.value = 'true') AS breached,
       100 * (count(*) - breached) / count(*) AS attainment
FROM current_timers s LEFT JOIN current_tasks t ON t.id = s.task.value
WHERE stage.value = 'completed' AND end_time_utc IS NOT NULL
  AND has_breached.value IN ('true', 'false')
GROUP BY 1, 2, 3
