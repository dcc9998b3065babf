SELECT *,
       CASE WHEN registry = 'account'
            THEN nullif(regexp_extract(source, '^(company[1-4])_accounts$', 1), '')
            WHEN registry = 'job' AND source ~ '^[^_]+_(gl_entries|job_card)$'
              OR registry = 'customer' AND source ~ '^[^_]+_(gl_entries|customer|job_card)$'
            THEN MAP {'bc': 'company1', 'Company2': 'company2'}[split_part(source, '_', 1)]
       END AS company
FROM key_registry
WHERE company IS NOT NULL
