-- uses: current_job_cards
SELECT DISTINCT company, job_no, description, status, changed_at, loaded_at FROM current_job_cards
