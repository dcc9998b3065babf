-- uses: accounts
SELECT company, account_no, system_modified_at,
       strftime(coalesce(changed_at, '9999-01-01'), '%Y-%m-%d %H:%M:%S.%f') AS last_modified,
       coalesce(system_modified_at[28:61], 'Not Available') AS utc_offset
FROM accounts
