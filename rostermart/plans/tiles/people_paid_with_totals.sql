SELECT grouping(grade_name) = 1 AS is_total, year, grade_name, count(DISTINCT employee_id) AS employees_paid,
       sum(gross)::DECIMAL(22, 2) AS total_payroll_cost
FROM (SELECT *, year(pay_date)::INT AS year FROM dated_payroll_facts)
GROUP BY year, ROLLUP (grade_name)
