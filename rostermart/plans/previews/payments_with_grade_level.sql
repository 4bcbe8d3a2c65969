SELECT payroll_id, load_date, job_grade AS job_grade_id, grade_level FROM stg_payroll JOIN bands USING (job_grade)
