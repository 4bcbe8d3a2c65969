SELECT load_date, count(*) AS payments, sum(monthly_salary_usd + overtime_pay_usd)::DECIMAL(22, 2) AS gross_pay
FROM stg_payroll
GROUP BY ALL
