SELECT employee_id, version_start, department AS department_id,
       strftime(pay_date, '%Y%m%d')::INT AS date_sk, job_grade AS job_grade_id,
       monthly_salary_usd AS base_pay, NULL::DECIMAL(12, 2) AS bonus, overtime_pay_usd AS overtime_pay,
       deductions_usd AS deductions, gross::DECIMAL(12, 2) AS gross_pay, net_pay_usd AS net_pay
FROM payroll_facts
