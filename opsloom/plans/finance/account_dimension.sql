-- uses: account_rows
SELECT * EXCLUDE (source) FROM account_rows
