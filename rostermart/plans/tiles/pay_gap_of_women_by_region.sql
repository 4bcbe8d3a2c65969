SELECT location, avg(base_salary) FILTER (gender = 'Female') / nullif(avg(base_salary), 0) - 1 AS pay_equity_gap_pct
FROM versions JOIN profiles USING (employee_id)
GROUP BY location
HAVING pay_equity_gap_pct IS NOT NULL
