-- uses: page_records
-- Every user record on a good page, in the same form as tasks and timers.
SELECT *, sys_id.value AS id,
       CASE WHEN regexp_full_match(COLUMNS('^(sys_.*_on|.*_time)$')['value'],
                                   '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN try_cast(COLUMNS('^(sys_.*_on|.*_time)$')['value'] AS TIMESTAMP)
       END AS "\1_utc"
FROM (
    SELECT page_id, position, run_at, is_last_attempt,
           unnest(from_json(record, replace('{"sys_id": ?, "user_name": ?, "name": ?, "active": ?,
               "department": ?, "manager": ?, "u_site": ?, "last_login_time": ?,
               "sys_created_on": ?, "sys_updated_on": ?}',
               '?', '{"value": "VARCHAR", "display_value": "VARCHAR"}')))
    FROM page_records
    WHERE feed = 'poll' AND entity = 'sys_user'
)
