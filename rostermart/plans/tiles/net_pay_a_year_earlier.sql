SELECT date_trunc('quarter', pay_date + INTERVAL 1 YEAR)::DATE AS quarter_start, grade_name,
       sum(net_pay_usd)::DECIMAL(22, 2) AS prior_period
FROM dated_payroll_facts
WHERE net_pay_usd IS NOT NULL AND year(pay_date) < 2030
GROUP BY ALL
