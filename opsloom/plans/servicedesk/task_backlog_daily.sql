-- uses: current_tasks
SELECT group_name AS assignment_group, day, count(*) FILTER (opened_on = day) AS opened,
       count(*) FILTER (closed_on = day) AS closed,
       count(*) FILTER (opened_on <= day AND (closed_on IS NULL OR closed_on > day)) AS backlog
FROM (
    SELECT group_name,
           (opened_at_utc AT TIME ZONE 'UTC' AT TIME ZONE 'Australia/Sydney')::DATE AS opened_on,
           (closed_at_utc AT TIME ZONE 'UTC' AT TIME ZONE 'Australia/Sydney')::DATE AS closed_on,
           unnest(generate_series(DATE '2024-03-01', DATE '2024-05-10', INTERVAL 1 DAY))::DATE
               AS day
    FROM current_tasks
    WHERE opened_at_utc IS NOT NULL AND (closed_at_utc IS NULL OR closed_at_utc >= opened_at_utc)
)
GROUP BY 1, 2
