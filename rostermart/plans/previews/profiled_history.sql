SELECT * EXCLUDE (opened_on) FROM versions JOIN profiles USING (employee_id)
