SELECT snapshot_date + 1 AS quarter_start, department_name, count(*) AS prior_month
FROM two_years_of_snapshots
WHERE is_active AND month(snapshot_date) IN (3, 6, 9, 12) AND year(snapshot_date + 1) = 2024
GROUP BY ALL
