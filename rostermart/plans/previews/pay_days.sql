SELECT pay_date AS full_date, dayname(pay_date) AS day_of_week,
       (year(pay_date) - (month(pay_date) < 4)::INT)::INT AS fiscal_year,
       [4, 1, 2, 3][quarter(pay_date)] AS fiscal_quarter, count(*) AS payments,
       sum(monthly_salary_usd + overtime_pay_usd)::DECIMAL(22, 2) AS gross_pay
FROM stg_payroll
WHERE year(pay_date) BETWEEN 2015 AND 2030
GROUP BY pay_date
