SELECT department_name, sum(overtime_pay_usd)::DECIMAL(22, 2) AS total_overtime_pay,
       total_overtime_pay::DOUBLE / nullif(sum(total_overtime_pay) OVER (), 0) AS share
FROM payroll_facts
WHERE overtime_pay_usd IS NOT NULL
GROUP BY department_name
