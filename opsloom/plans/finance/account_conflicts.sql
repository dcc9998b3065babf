-- uses: ranked_accounts
SELECT account_no, string_agg(company, ',' ORDER BY company) AS companies,
       count(DISTINCT nullif(lower(trim(search_name, ' ')), '')) AS names,
       count(DISTINCT nullif(lower(trim(account_category, ' ')), '')) AS categories
FROM ranked_accounts
WHERE age = 1
GROUP BY account_no
HAVING names > 1 OR categories > 1
