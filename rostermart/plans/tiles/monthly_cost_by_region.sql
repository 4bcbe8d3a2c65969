SELECT month_start, location, sum(gross)::DECIMAL(22, 2) AS total_payroll_cost
FROM dated_payroll_facts
WHERE gross IS NOT NULL
GROUP BY ALL
