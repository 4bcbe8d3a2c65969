SELECT payroll_id, employee_id, pay_date, net_pay_usd AS net_pay,
       (gross - deductions_usd)::DECIMAL(14, 2) AS expected_net, (net_pay - expected_net)::DECIMAL(15, 2) AS difference,
       if(difference IS NULL, 'incomplete', 'mismatch') AS finding
FROM payments
WHERE difference IS NULL OR difference != 0
