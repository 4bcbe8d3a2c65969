SELECT * EXCLUDE (opened_on), true AS has_unused_key
FROM versions
WHERE opened_on = (SELECT max(load_date) FROM employee_rows)
