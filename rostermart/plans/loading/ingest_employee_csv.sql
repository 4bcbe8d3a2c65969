SELECT f[1] AS employee_id, f[2] AS first_name, f[3] AS last_name, f[4] AS full_name, f[5] AS email,
       f[6] AS phone, f[7] AS gender, f[8] AS ethnicity, f[9]::DATE AS date_of_birth,
       f[10]::DATE AS hire_date, f[11]::DATE AS termination_date, f[12] AS exit_reason,
       f[13] AS employment_status, f[14] AS employment_type, f[15] AS department, f[16] AS job_grade,
       f[17] AS job_title, f[18] AS region_name, f[19] AS country, f[20] AS cost_center,
       f[21] AS manager_id, f[22]::DECIMAL(12, 2) AS base_salary_usd,
       f[23]::DECIMAL(12, 2) AS bonus_amount_usd, f[24]::DECIMAL(6, 4) AS bonus_pct,
       f[25]::DECIMAL(12, 2) AS total_comp_usd, f[26]::DECIMAL(5, 1) AS years_of_service,
       f[27]::INT AS attrition_risk_score, f[28] AS source_system, f[29]::DATE AS load_date
FROM csv_lines
WHERE feed = 'employee' AND outcome = 'accepted'
