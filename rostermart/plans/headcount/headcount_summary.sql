SELECT snapshot_date, year(snapshot_date)::INT AS year, month(snapshot_date)::INT AS month,
       monthname(snapshot_date) AS month_name, year(snapshot_date)::INT AS fiscal_year,
       quarter(snapshot_date)::INT AS fiscal_quarter, department_name, grade_name,
       count(*) AS employees_on_roster, count(*) FILTER (is_active) AS active_headcount,
       count(*) FILTER (is_new_hire) AS new_hires, count(*) FILTER (is_termination) AS terminations,
       avg(tenure_days) / 365 AS avg_tenure_years
FROM snapshots
GROUP BY ALL
