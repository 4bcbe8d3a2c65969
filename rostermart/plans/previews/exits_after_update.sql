SELECT employee_id, termination_date, exit_reason
FROM latest
WHERE employee_id IN (SELECT employee_id FROM employee_rows QUALIFY load_date < max(load_date) OVER ())
