SELECT employee_id, employee_id IN (SELECT employee_id FROM staff) AS is_active,
       hire_date >= '2024-12-01' AS is_new_hire,
       coalesce(termination_date BETWEEN '2024-12-01' AND '2024-12-31', false) AS is_termination,
       (DATE '2024-12-31' - hire_date)::INT AS tenure_days
FROM latest
WHERE hire_date <= '2024-12-31'
