SELECT snapshot_date, year(snapshot_date)::INT AS year, month(snapshot_date)::INT AS month,
       monthname(snapshot_date) AS month_name, department_name, count(*) FILTER (is_active) AS active_headcount,
       count(*) FILTER (is_termination) AS terminations,
       100 * terminations / nullif(active_headcount, 0) AS attrition_rate_pct
FROM snapshots
GROUP BY snapshot_date, department_name
