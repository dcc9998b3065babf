-- uses: task_versions, current_timers
WITH spans AS (
    SELECT id, sys_updated_on_utc AS since, nullif(state.value, '') AS code,
           nullif(priority.value, '') AS priority, group_name, opened_at_utc,
           assigned_to.value <> '' AS is_assigned, lag(state.value) OVER life AS code_before,
           lead(since) OVER life AS next_at
    FROM task_versions
    WINDOW life AS (PARTITION BY id ORDER BY sys_updated_on_utc)
), lives AS (
    SELECT id, min(since) FILTER (is_assigned) AS assigned_at,
           min(since) FILTER (code IN ('6', '7')) AS resolved_at,
           count(*) FILTER (code IN ('1', '2', '3') AND code_before IN ('6', '7', '8')) AS reopenings,
           sum(if(code = '1', lasted, 0))::BIGINT AS new_seconds,
           sum(if(code = '2', lasted, 0))::BIGINT AS working_seconds,
           sum(if(code = '3', lasted, 0))::BIGINT AS hold_seconds
    FROM (
        SELECT *, greatest(date_diff('second', since, coalesce(next_at, '2024-05-10')), 0) AS lasted
        FROM spans
    )
    GROUP BY id
)
SELECT id AS sys_id, code AS state, priority, group_name AS assignment_group,
       opened_at_utc AS opened_at, lives.* EXCLUDE (id),
       (SELECT count(*) FROM current_timers WHERE task.value = lives.id) AS timers,
       (SELECT count(*) FROM current_timers
        WHERE task.value = lives.id AND has_breached.value = 'true') AS breached_timers
FROM lives JOIN spans USING (id)
WHERE next_at IS NULL
