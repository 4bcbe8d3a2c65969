SELECT year(pay_date)::INT AS year, gender, sum(gross)::DOUBLE / count(DISTINCT version_id) AS avg_payroll_per_employee
FROM dated_payroll_facts JOIN profiles USING (employee_id)
GROUP BY ALL
HAVING count(gross) > 0
