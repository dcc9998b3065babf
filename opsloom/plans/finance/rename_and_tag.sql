-- uses: registry_left_join
SELECT task_guid AS job_identifier, replace(company, 'c', 'C') AS source_origin,
       job_no AS source_code, description AS job_description,
       bill_to_customer_no AS bill_to_customer_number,
       sell_to_customer_no AS sell_to_customer_number, global_dimension_1_code AS company_code,
       global_dimension_2_code AS division_code, status AS job_status, creation_date AS created_at,
       ending_date AS ended_at, system_modified_at AS last_modified_at
FROM registry_left_join
