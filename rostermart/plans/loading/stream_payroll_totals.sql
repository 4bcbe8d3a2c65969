SELECT month_start, department, count(*) AS payment_count, sum(gross)::DECIMAL(22, 2) AS total_gross,
       sum(net_pay_usd)::DECIMAL(22, 2) AS total_net
FROM payments
GROUP BY ALL
