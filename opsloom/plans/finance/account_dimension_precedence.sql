-- uses: account_rows, exclude_higher_priority
SELECT r.* EXCLUDE (source)
FROM account_rows r JOIN exclude_higher_priority e ON key_no = gl_account_no AND e.source = r.source
