-- uses: ranked_accounts
WITH changes AS (
    SELECT *, [search_name, account_category, account_type] AS v
    FROM ranked_accounts
    WHERE changed_at IS NOT NULL
    QUALIFY age = min(age) OVER (PARTITION BY company, account_no, changed_at)
), starts AS (
    SELECT * FROM changes
    QUALIFY v IS DISTINCT FROM lag(v) OVER (PARTITION BY company, account_no ORDER BY changed_at)
)
SELECT company, account_no, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY company, account_no ORDER BY changed_at) AS valid_to,
       search_name, account_category, account_type
FROM starts
