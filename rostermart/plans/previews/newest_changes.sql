SELECT employee_id, first_name, last_name, department_id, job_grade_id, manager_id, location,
       opened_on AS load_date, effective_start_date = '1900-01-01' AS is_first
FROM versions
WHERE opened_on = (SELECT max(load_date) FROM employee_rows)
