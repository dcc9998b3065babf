-- uses: accounts, latest_version
SELECT m.*, coalesce(n, 0) AS current_versions,
       CASE WHEN n IS NULL THEN 'vanished' WHEN n = 1 THEN 'single' ELSE 'tied' END AS verdict
FROM (
    SELECT company, account_no, count(*) AS versions, max(changed_at) AS max_changed_at,
           max(loaded_at) AS max_loaded_at
    FROM accounts
    GROUP BY 1, 2
) m
LEFT JOIN (SELECT company, account_no, count(*) AS n FROM latest_version GROUP BY 1, 2)
  USING (company, account_no)
