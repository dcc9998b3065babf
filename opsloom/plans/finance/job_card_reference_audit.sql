-- uses: filter_sources
WITH used AS (
    SELECT company, job_no, unnest(['bill_to', 'sell_to', 'entity', 'division']) AS role,
           unnest([bill_to_customer_no, sell_to_customer_no, global_dimension_1_code,
                   global_dimension_2_code]) AS reference
    FROM job_card_versions
    WHERE job_no IS NOT NULL
)
SELECT company, role, reference,
       if(if(role LIKE '%_to',
             reference IN (SELECT key_no FROM key_registry WHERE registry = 'customer'),
             reference IN (SELECT code FROM dimension_codes)), 'wrong_list', 'unknown') AS problem,
       count(DISTINCT job_no) AS jobs
FROM used u
WHERE trim(reference, ' ') <> '' AND NOT if(
    role LIKE '%_to',
    EXISTS (FROM filter_sources e
            WHERE registry = 'customer' AND e.company = u.company AND key_no = reference),
    EXISTS (FROM dimension_codes WHERE dimension_code = upper(role) AND code = reference)
)
GROUP BY 1, 2, 3
