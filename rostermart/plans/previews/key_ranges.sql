SELECT load_no, count(*) AS employees, count(*) AS distinct_keys,
       (sum(employees) OVER (ORDER BY load_no) - employees + 1)::BIGINT AS first_key,
       sum(employees) OVER (ORDER BY load_no)::BIGINT AS last_key
FROM (SELECT if(min(load_date) = max(max(load_date)) OVER (), 2, 1) AS load_no FROM employee_rows GROUP BY employee_id)
GROUP BY load_no
