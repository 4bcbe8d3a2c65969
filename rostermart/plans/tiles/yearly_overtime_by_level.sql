SELECT year(pay_date)::INT AS year, grade_level, sum(overtime_pay_usd)::DECIMAL(22, 2) AS total_overtime_pay
FROM dated_payroll_facts JOIN bands USING (job_grade)
WHERE overtime_pay_usd IS NOT NULL
GROUP BY ALL
