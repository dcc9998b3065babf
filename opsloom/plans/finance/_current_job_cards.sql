-- uses: job_cards
SELECT DISTINCT * FROM job_cards
WINDOW job AS (PARTITION BY company, job_no)
QUALIFY changed_at = max(changed_at) OVER job AND loaded_at = max(loaded_at) OVER job
