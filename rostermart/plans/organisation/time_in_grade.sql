SELECT employee_id, load_date AS start_date, job_grade, lead(load_date) OVER history AS end_date,
       lead(job_grade) OVER history AS next_grade,
       (coalesce(end_date, (SELECT max(load_date) FROM employee_rows)) - load_date)::INT AS days_in_grade,
       try_cast(regexp_extract(next_grade, '^G(\d{1,3})$', 1) AS INT)
           > try_cast(regexp_extract(job_grade, '^G(\d{1,3})$', 1) AS INT) AS is_promotion
FROM (
    SELECT * FROM employee_rows WHERE job_grade != ''
    QUALIFY job_grade IS DISTINCT FROM lag(job_grade) OVER (PARTITION BY employee_id ORDER BY load_date)
)
WINDOW history AS (PARTITION BY employee_id ORDER BY load_date)
