-- uses: filter_sources
WITH staged AS (
    SELECT 'account' AS registry, company, account_no AS key_no FROM account_versions
    UNION ALL
    SELECT 'job', company, job_no FROM job_card_versions
), registered AS (
    SELECT registry, company, key_no FROM filter_sources WHERE registry <> 'customer'
)
SELECT *, count(*) AS affected_rows
FROM (
    SELECT *, 'unregistered' AS problem
    FROM staged ANTI JOIN registered USING (registry, company, key_no)
    UNION ALL
    SELECT *, 'never_staged' FROM registered ANTI JOIN staged USING (registry, company, key_no)
)
WHERE key_no IS NOT NULL
GROUP BY ALL
