-- uses: accounts
SELECT DISTINCT * FROM accounts
WINDOW account AS (PARTITION BY company, account_no)
QUALIFY changed_at = max(changed_at) OVER account AND loaded_at = max(loaded_at) OVER account
