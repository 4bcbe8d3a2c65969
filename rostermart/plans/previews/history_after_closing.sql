SELECT * EXCLUDE (opened_on) FROM versions WHERE opened_on < (SELECT max(load_date) FROM employee_rows)
