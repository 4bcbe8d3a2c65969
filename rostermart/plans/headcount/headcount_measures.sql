SELECT snapshot_date, department_name, sum(1) FILTER (is_active)::BIGINT AS active_headcount,
       sum(1) FILTER (is_active AND is_new_hire)::BIGINT AS new_hires_mtd,
       sum(1) FILTER (is_termination)::BIGINT AS terminations_mtd,
       sum(CASE WHEN is_termination THEN -1 WHEN is_active AND is_new_hire THEN 1 END)::BIGINT
           AS net_headcount_change,
       terminations_mtd / active_headcount AS attrition_rate_pct,
       avg(tenure_days) FILTER (is_active) / 365 AS avg_tenure_years, avg(tenure_days) AS avg_tenure_days
FROM snapshots
GROUP BY snapshot_date, department_name
