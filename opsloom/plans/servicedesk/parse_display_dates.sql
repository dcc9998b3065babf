SELECT delivery_id, sys_id.value AS sys_id, days[1] AS sys_created_on_date,
       days[2] AS sys_updated_on_date, days[3] AS opened_at_date, days[4] AS closed_at_date,
       (len([t FOR t IN shown IF t <> '']) - list_count(days))::INT AS unreadable
FROM (
    SELECT *,
           [p.display_value FOR p IN [sys_created_on, sys_updated_on, opened_at, closed_at]]
               AS shown,
           [CASE WHEN strftime(try_strptime(t, '%d-%m-%Y %H:%M:%S'), '%d-%m-%Y %H:%M:%S') = t
                 THEN try_strptime(t, '%d-%m-%Y %H:%M:%S')::DATE END FOR t IN shown] AS days
    FROM task_records
)
