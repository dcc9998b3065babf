-- Every version with a key, with its change time and load time if they are readable.
SELECT * EXCLUDE (local_part, readable),
       CASE WHEN system_modified_at = '' THEN TIMESTAMP '1900-01-01'
            WHEN regexp_full_match(local_part, readable)
            THEN try_cast(local_part[:19] AS TIMESTAMP) + to_microseconds(
                (rpad(regexp_extract(local_part, '\.(\d+)', 1), 7, '0')::BIGINT + 5) // 10)
       END AS changed_at,
       CASE WHEN regexp_full_match(adf_run_time, readable) THEN try_cast(adf_run_time AS TIMESTAMP)
       END AS loaded_at
FROM (
    SELECT *, system_modified_at[:27] AS local_part,
           '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?Z?' AS readable
    FROM account_versions
    WHERE account_no IS NOT NULL
)
