-- Every task delivery with its key as `id` and each time, if readable, as `<field>_utc`.
SELECT *, sys_id.value AS id, nullif(assignment_group.display_value, '') AS group_name,
       CASE WHEN regexp_full_match(COLUMNS('^(sys_.*_on|opened_at|closed_at)$')['value'],
                                   '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN try_cast(COLUMNS('^(sys_.*_on|opened_at|closed_at)$')['value'] AS TIMESTAMP)
       END AS "\1_utc"
FROM task_records
