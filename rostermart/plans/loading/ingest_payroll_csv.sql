SELECT f[1] AS payroll_id, f[2] AS employee_id, f[3] AS pay_period, f[4]::DATE AS pay_date,
       f[5] AS department, f[6] AS region_name, f[7] AS job_grade,
       f[8]::DECIMAL(12, 2) AS monthly_salary_usd, f[9]::DECIMAL(6, 2) AS overtime_hours,
       f[10]::DECIMAL(12, 2) AS overtime_pay_usd, f[11]::DECIMAL(12, 2) AS deductions_usd,
       f[12]::DECIMAL(12, 2) AS net_pay_usd, f[13] AS payroll_status, f[14] AS cost_center,
       f[15] AS source_system, f[16]::DATE AS load_date
FROM csv_lines
WHERE feed = 'payroll' AND outcome = 'accepted'
