SELECT pay_date AS full_date, department_name, grade_level, location, monthly_salary_usd AS base_pay,
       net_pay_usd AS net_pay
FROM dated_payroll_facts JOIN bands USING (job_grade)
