SELECT month_end, grade_name, count(*) / count(DISTINCT snapshot_date) AS avg_active_headcount_12m
FROM two_years_of_snapshots
JOIN months ON datediff('month', snapshot_date, month_end) BETWEEN 0 AND 11 AND year(month_end) = 2024
WHERE is_active
GROUP BY ALL
