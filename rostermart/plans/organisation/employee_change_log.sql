SELECT employee_id, load_date, attribute_name, lag(new_value) OVER history AS old_value, new_value
FROM (
    SELECT employee_id, load_date, unnest(['department', 'job_grade', 'manager_id', 'region_name']) AS attribute_name,
           unnest([department, job_grade, manager_id, region_name]) AS new_value
    FROM employee_rows
)
WINDOW history AS (PARTITION BY employee_id, attribute_name ORDER BY load_date)
QUALIFY row_number() OVER history > 1 AND coalesce(old_value, '') != coalesce(new_value, '')
