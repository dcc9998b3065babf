-- uses: users
-- Every user record with a usable key, as it would be stored.
SELECT page_id, position,
       nullif(regexp_replace(left(COLUMNS('_value$'), 190), '[^\x20-\x7F]', '', 'g'), ''),
       COLUMNS('(sys.*)_utc') AT TIME ZONE 'UTC' AT TIME ZONE 'Australia/Sydney' AS "\1_aest",
       COLUMNS('(last.*)_utc') AT TIME ZONE 'UTC' AT TIME ZONE 'Australia/Sydney' AS "\1_aest",
       id AS sys_id, run_at AS data_timestamp
FROM (
    SELECT *,
           user_name.value AS user_name_value, user_name.display_value AS user_name_display_value,
           name.value AS name_value, name.display_value AS name_display_value,
           active.value AS active_value, active.display_value AS active_display_value,
           department.value AS department_value,
           department.display_value AS department_display_value,
           manager.value AS manager_value, manager.display_value AS manager_display_value,
           u_site.value AS u_site_value, u_site.display_value AS u_site_display_value,
           last_login_time.value AS last_login_time_value,
           last_login_time.display_value AS last_login_time_display_value,
           sys_created_on.value AS sys_created_on_value,
           sys_created_on.display_value AS sys_created_on_display_value,
           sys_updated_on.value AS sys_updated_on_value,
           sys_updated_on.display_value AS sys_updated_on_display_value
    FROM users
)
WHERE length(id) BETWEEN 1 AND 190
