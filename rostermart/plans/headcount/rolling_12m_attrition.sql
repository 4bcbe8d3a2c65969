SELECT month_end AS period_end, department_name,
       count(*) FILTER (is_active) / nullif(count(DISTINCT snapshot_date) FILTER (is_active), 0)
           AS avg_active_headcount_12m,
       nullif(count(*) FILTER (is_termination), 0) AS terminations_12m,
       terminations_12m / avg_active_headcount_12m AS attrition_rate_12m_pct
FROM snapshots JOIN months ON datediff('month', snapshot_date, month_end) BETWEEN 0 AND 11
GROUP BY month_end, department_name
