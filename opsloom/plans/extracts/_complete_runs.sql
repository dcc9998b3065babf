-- uses: scans
SELECT entity, run_at FROM scans WHERE feed = 'snapshot' GROUP BY 1, 2 HAVING bool_and(complete)
