-- uses: latest_job_card_versions
SELECT (3 - grouping(company) - grouping(company_code) - grouping(division_code))::INT AS depth,
       company, company_code, division_code, count(*) AS jobs,
       count(*) FILTER (status = 'Open') AS open_jobs,
       count(*) FILTER (status = 'Completed') AS completed_jobs,
       count(DISTINCT bill_to_customer_no) FILTER (trim(bill_to_customer_no, ' ') <> '')
           AS customers
FROM (
    SELECT *,
           if(global_dimension_1_code IN
                  (SELECT code FROM dimension_codes WHERE dimension_code = 'ENTITY'),
              global_dimension_1_code, 'Not Available') AS company_code,
           if(global_dimension_2_code IN
                  (SELECT code FROM dimension_codes WHERE dimension_code = 'DIVISION'),
              global_dimension_2_code, 'Not Available') AS division_code
    FROM latest_job_card_versions
)
GROUP BY ROLLUP (company, company_code, division_code)
HAVING count(*) > 0
