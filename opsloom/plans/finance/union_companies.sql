-- uses: registry_matched, filter_sources, latest_version
SELECT * FROM registry_matched
UNION
SELECT key_no, source, v.* EXCLUDE (account_no, company)
FROM filter_sources e LEFT JOIN latest_version v ON account_no = key_no AND v.company = e.company
WHERE registry = 'account' AND e.company <> 'company1'
