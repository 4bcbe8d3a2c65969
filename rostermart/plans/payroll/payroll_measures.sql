SELECT month_start, department_name, sum(gross)::DECIMAL(22, 2) AS total_payroll_cost,
       sum(net_pay_usd)::DECIMAL(22, 2) AS total_net_pay, sum(overtime_pay_usd)::DECIMAL(22, 2) AS total_overtime_pay,
       sum(deductions_usd)::DECIMAL(22, 2) AS total_deductions,
       sum(gross)::DOUBLE / count(DISTINCT version_id) AS avg_payroll_per_employee,
       sum(overtime_pay_usd)::DOUBLE / nullif(sum(gross), 0) AS overtime_pct
FROM dated_payroll_facts
GROUP BY ALL
