-- uses: task_versions
WITH tracked AS (
    SELECT id AS sys_id, sys_updated_on_utc AS valid_from,
           [nullif(state.value, ''), nullif(priority.value, ''), group_name,
            nullif(assigned_to.value, '')] AS v
    FROM task_versions
), starts AS (
    SELECT * FROM tracked
    QUALIFY v IS DISTINCT FROM lag(v) OVER (PARTITION BY sys_id ORDER BY valid_from)
)
SELECT sys_id, valid_from,
       lead(valid_from) OVER (PARTITION BY sys_id ORDER BY valid_from) AS valid_to,
       v[1] AS state, v[2] AS priority, v[3] AS assignment_group, v[4] AS assigned_to,
       date_diff('second', valid_from, valid_to) AS seconds
FROM starts
