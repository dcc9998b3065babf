-- uses: ranked_job_cards
SELECT month_end, company, if(trim(status, ' ') <> '', status, NULL) AS status, count(*) AS jobs,
       count(*) FILTER (last_day(changed_at) = month_end) AS changed_in_month
FROM (
    SELECT *
    FROM ranked_job_cards
    JOIN unnest(['2024-03-31', '2024-04-30', '2024-05-31']::DATE[]) ends(month_end)
      ON changed_at::DATE <= month_end
    QUALIFY age = min(age) OVER (PARTITION BY month_end, company, job_no)
)
GROUP BY 1, 2, 3
