SELECT payroll_id, load_date, monthly_salary_usd AS base_pay, NULL::DECIMAL(12, 2) AS bonus,
       overtime_pay_usd AS overtime_pay, deductions_usd AS deductions,
       (monthly_salary_usd + overtime_pay_usd)::DECIMAL(13, 2) AS gross_pay, net_pay_usd AS net_pay
FROM stg_payroll
