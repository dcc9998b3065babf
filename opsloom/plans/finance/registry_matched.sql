-- uses: latest_version
SELECT DISTINCT key_no, source, v.* EXCLUDE (account_no, company)
FROM key_registry JOIN latest_version v ON account_no = key_no AND company = 'company1'
WHERE registry = 'account'
