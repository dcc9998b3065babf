-- uses: job_cards
-- Each job's versions, numbered from the latest.
SELECT *, row_number() OVER (
    PARTITION BY company, job_no
    ORDER BY changed_at DESC, loaded_at DESC, description DESC, bill_to_customer_no DESC,
             sell_to_customer_no DESC, global_dimension_1_code DESC, global_dimension_2_code DESC,
             status DESC, creation_date DESC, ending_date DESC
) AS age
FROM job_cards
