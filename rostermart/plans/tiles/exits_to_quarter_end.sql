SELECT months.month_start AS quarter_start, department_name, count(*) AS terminations_ytd
FROM snapshots JOIN months ON quarter(snapshot_date) <= quarter(month_end)
WHERE is_termination AND year(month_end) = 2024 AND month(month_end) IN (1, 4, 7, 10)
GROUP BY ALL
