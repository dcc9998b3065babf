-- uses: complete_runs, scanned_records, leaves
WITH steps AS (
    SELECT *, lag(run_at) OVER (PARTITION BY entity ORDER BY run_at) AS run_before
    FROM complete_runs
    QUALIFY run_before IS NOT NULL
), fields AS (
    SELECT r.entity, run_at, sys_id, field_name, field_value
    FROM (
        SELECT *, record ->> 'sys_id' AS sys_id FROM scanned_records WHERE feed = 'snapshot'
        QUALIFY row_number() OVER (
            PARTITION BY entity, run_at, sys_id ORDER BY page_id DESC, position DESC
        ) = 1
    ) r JOIN leaves USING (page_id, position)
    WHERE sys_id <> ''
), earlier AS (
    SELECT s.entity, s.run_at, sys_id, field_name, field_value AS was
    FROM steps s JOIN fields f ON f.entity = s.entity AND f.run_at = run_before
), later AS (
    SELECT entity, run_at, sys_id, field_name, field_value AS became
    FROM steps JOIN fields USING (entity, run_at)
)
SELECT entity, run_at, sys_id,
       CASE WHEN count(was) = 0 THEN 'added' WHEN count(became) = 0 THEN 'removed'
            ELSE 'changed' END AS change,
       if(change = 'changed',
          string_agg(field_name, ',' ORDER BY field_name) FILTER (was IS DISTINCT FROM became),
          NULL) AS changed_fields
FROM earlier FULL JOIN later USING (entity, run_at, sys_id, field_name)
GROUP BY 1, 2, 3
HAVING bool_or(was IS DISTINCT FROM became)
