WITH on_the_day AS (
    SELECT * FROM versions WHERE effective_start_date <= '2024-06-30'
    QUALIFY effective_start_date = max(effective_start_date) OVER (PARTITION BY employee_id)
)
SELECT e.employee_id, e.effective_start_date AS version_start, e.department_id AS department,
       e.job_grade_id AS job_grade, e.manager_id, e.location AS region_name,
       m.department_id AS manager_department, m.job_grade_id AS manager_grade
FROM on_the_day e
JOIN latest USING (employee_id)
LEFT JOIN on_the_day m ON m.employee_id = e.manager_id
WHERE hire_date <= '2024-06-30' AND coalesce(termination_date > '2024-06-30', true)
