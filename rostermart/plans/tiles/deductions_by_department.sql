SELECT department_name, sum(deductions_usd)::DECIMAL(22, 2) AS total_deductions
FROM payroll_facts
WHERE deductions_usd IS NOT NULL
GROUP BY ALL
