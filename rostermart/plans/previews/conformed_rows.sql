SELECT employee_id, first_name, last_name, department AS department_id, job_grade AS job_grade_id, manager_id,
       region_name AS location, load_date
FROM stg_employee_master
