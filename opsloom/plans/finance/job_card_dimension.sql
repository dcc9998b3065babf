-- uses: rename_and_tag, job_cards
SELECT job_identifier, source_origin, source_code,
       nullif(regexp_replace(COLUMNS('description'), '^ +$', ''), ''),
       coalesce(COLUMNS('_number$|^(company|division)_code$'), 'Not Available'),
       nullif(regexp_replace(COLUMNS('job_status|created_at|ended_at'), '^ +$', ''), ''),
       strftime(coalesce(changed_at, '9999-01-01'), '%Y-%m-%d %H:%M:%S.%f') AS last_modified_at,
       coalesce(system_modified_at[28:61], 'Not Available') AS last_modified_utc_offset,
       TIMESTAMP '2024-05-10' AS dw_insert_timestamp
FROM (SELECT DISTINCT * FROM rename_and_tag)
LEFT JOIN (SELECT DISTINCT system_modified_at, changed_at FROM job_cards)
  ON system_modified_at = last_modified_at
