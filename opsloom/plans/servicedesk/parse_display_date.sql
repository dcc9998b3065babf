SELECT delivery_id, days[1] AS sys_created_on_date, days[2] AS sys_updated_on_date,
       days[3] AS planned_end_time_date
FROM (
    SELECT *,
           [p.display_value FOR p IN [sys_created_on, sys_updated_on, planned_end_time]] AS shown,
           [CASE WHEN strftime(try_strptime(t, '%d-%m-%Y %H:%M:%S'), '%d-%m-%Y %H:%M:%S') = t
                 THEN try_strptime(t, '%d-%m-%Y %H:%M:%S')::DATE END FOR t IN shown] AS days
    FROM sla_records
)
