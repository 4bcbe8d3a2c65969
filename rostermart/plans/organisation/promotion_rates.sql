WITH on_ladder AS (
    SELECT day, employee_id, gender, job_grade, try_cast(job_grade[2:] AS INT) AS rung
    FROM (
        FROM employee_rows JOIN (VALUES (DATE '2023-12-31'), (DATE '2024-12-31')) days(day) ON load_date <= day
        QUALIFY load_date = max(load_date) OVER (PARTITION BY employee_id, day)
    )
    WHERE hire_date <= day AND coalesce(termination_date > day, true) AND regexp_full_match(job_grade, 'G[0-9]{1,3}')
)
SELECT earlier.job_grade, later.gender, count(*) AS eligible, count(*) FILTER (later.rung > earlier.rung) AS promoted,
       promoted / eligible AS promotion_rate
FROM on_ladder earlier JOIN on_ladder later ON earlier.employee_id = later.employee_id AND earlier.day < later.day
GROUP BY 1, 2
