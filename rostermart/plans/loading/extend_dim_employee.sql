SELECT employee_id, effective_start_date, profiles.* EXCLUDE (employee_id)
FROM versions JOIN profiles USING (employee_id)
