-- uses: filter_sources, lookup_typed_dimension
SELECT *
FROM (
    SELECT DISTINCT company, key_no AS job_no, task_guid FROM filter_sources WHERE registry = 'job'
)
LEFT JOIN lookup_typed_dimension USING (company, job_no)
