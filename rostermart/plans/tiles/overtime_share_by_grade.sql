SELECT year(pay_date)::INT AS year, grade_name, sum(overtime_pay_usd)::DOUBLE / sum(gross) AS overtime_pct
FROM dated_payroll_facts
GROUP BY ALL
HAVING sum(gross) != 0
