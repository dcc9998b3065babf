-- uses: union_companies
-- The rows of the account dimension, each still with the source of its registry entry.
SELECT key_no AS gl_account_no, coalesce(search_name, 'Not Available') AS display_name,
       coalesce(income_balance, 'Not Available') AS income_balance,
       if(trim(account_category, ' ') <> '', account_category, 'Not Available') AS account_category,
       if(trim(account_subcategory_descript, ' ') <> '', account_subcategory_descript,
          'Not Available') AS account_subcategory,
       coalesce(account_type, 'Not Available') AS account_type,
       strftime(coalesce(changed_at, '9999-01-01'), '%Y-%m-%d %H:%M:%S.%f')
           AS last_modified_datetime,
       coalesce(system_modified_at[28:61], 'Not Available') AS last_modified_datetime_utc_offset,
       TIMESTAMP '2024-05-10' AS dw_insert_timestamp,
       source
FROM union_companies
