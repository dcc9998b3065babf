-- uses: join_device_kpis
SELECT device_id, month_start, availability,
       coalesce(COLUMNS(* EXCLUDE (device_id, month_start, availability))::DOUBLE, 0)
FROM join_device_kpis
