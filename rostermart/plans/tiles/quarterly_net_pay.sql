SELECT date_trunc('quarter', pay_date)::DATE AS quarter_start, department_name,
       sum(net_pay_usd)::DECIMAL(22, 2) AS total_net_pay
FROM dated_payroll_facts
WHERE net_pay_usd IS NOT NULL
GROUP BY ALL
