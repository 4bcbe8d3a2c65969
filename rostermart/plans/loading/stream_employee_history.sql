SELECT employee_id, effective_start_date, effective_end_date, is_current, department_id, job_grade_id,
       manager_id, location
FROM versions
