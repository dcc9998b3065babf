-- uses: filter_sources
SELECT key_no, min(source) AS source
FROM filter_sources
WHERE registry = 'account' AND key_no IS NOT NULL
GROUP BY key_no
