-- uses: ranked_accounts
SELECT company, account_no, search_name, account_category, changed_at, loaded_at,
       CASE WHEN loaded_at < '2024-04-15' THEN 'untouched'
            WHEN min(loaded_at) OVER (PARTITION BY company, account_no) < '2024-04-15'
                THEN 'updated'
            ELSE 'inserted' END AS action
FROM ranked_accounts
QUALIFY age = 1
