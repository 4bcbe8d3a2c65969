WITH rates AS (
    SELECT month_end AS period_end, department_name,
           nullif(count(*) FILTER (is_termination), 0) * count(DISTINCT snapshot_date) FILTER (is_active)
               / nullif(count(*) FILTER (is_active), 0) AS rate
    FROM snapshots JOIN months ON snapshot_date <= month_end AND year(month_end) = 2024
    GROUP BY ALL
)
SELECT period_end, department_name, rate AS current_period,
       lag(rate) OVER (PARTITION BY department_name ORDER BY period_end) AS prior_month,
       coalesce(rate, 0) - prior_month AS mom_change, mom_change / prior_month AS mom_change_pct
FROM rates
