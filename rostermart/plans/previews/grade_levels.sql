SELECT job_grade, count(*) AS extract_rows, any_value(grade_level) AS grade_level
FROM stg_employee_master LEFT JOIN bands USING (job_grade)
GROUP BY job_grade
