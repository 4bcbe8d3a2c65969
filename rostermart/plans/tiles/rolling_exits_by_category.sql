SELECT month_end, attrition_category, count(*) AS terminations_12m
FROM two_years_of_snapshots
JOIN profiles USING (employee_id)
JOIN months ON datediff('month', snapshot_date, month_end) BETWEEN 0 AND 11 AND year(month_end) = 2024
WHERE is_termination
GROUP BY ALL
