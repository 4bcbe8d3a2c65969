SELECT employee_id, department, job_grade, hire_date
FROM employee_rows
QUALIFY min(load_date) OVER (PARTITION BY employee_id) = max(load_date) OVER ()
