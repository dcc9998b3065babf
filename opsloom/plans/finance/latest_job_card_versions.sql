-- uses: ranked_job_cards
SELECT company, job_no, * EXCLUDE (company, job_no, system_modified_at, adf_run_time, age)
FROM ranked_job_cards
WHERE age = 1
