SELECT month_start, grade_name, avg(tenure_days) / 365 AS avg_tenure_years FROM snapshots WHERE is_active GROUP BY ALL
