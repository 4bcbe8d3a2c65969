SELECT month_end,
       count(*) FILTER (is_termination) * count(DISTINCT snapshot_date) FILTER (is_active) / count(*) FILTER (is_active)
           AS attrition_rate_12m_pct
FROM two_years_of_snapshots
JOIN months ON datediff('month', snapshot_date, month_end) BETWEEN 0 AND 11 AND year(month_end) = 2024
GROUP BY ALL
HAVING bool_or(is_termination) AND bool_or(is_active)
