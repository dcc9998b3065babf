-- uses: accounts
-- Each account's versions, numbered from the latest.
SELECT *, row_number() OVER (
    PARTITION BY company, account_no
    ORDER BY changed_at DESC, loaded_at DESC, search_name DESC, income_balance DESC,
             account_category DESC, account_subcategory_descript DESC, account_type DESC,
             system_modified_at DESC, adf_run_time DESC
) AS age
FROM accounts
