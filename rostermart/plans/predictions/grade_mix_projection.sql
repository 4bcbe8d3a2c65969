WITH RECURSIVE states AS (
    SELECT employee_id, job_grade, year(day) AS year
    FROM (SELECT *, unnest([DATE '2023-12-31', DATE '2024-12-31']) AS day FROM employee_rows)
    WHERE load_date <= day
    QUALIFY load_date = max(load_date) OVER (PARTITION BY employee_id, day)
        AND job_grade IS NOT NULL AND hire_date <= day AND coalesce(termination_date > day, true)
),
rates AS (
    SELECT a.job_grade AS origin, b.job_grade AS target, count(*) / sum(count(*)) OVER (PARTITION BY a.job_grade) AS rate
    FROM states a LEFT JOIN states b ON a.employee_id = b.employee_id AND b.year = 2024
    WHERE a.year = 2023 GROUP BY 1, 2
    UNION ALL
    SELECT job_grade, job_grade, (min(year) = 2024)::INT FROM states GROUP BY job_grade
),
projection AS (
    SELECT job_grade, 0 AS years_ahead, count(*) FILTER (year = 2024)::DOUBLE AS expected_headcount
    FROM states GROUP BY job_grade
    UNION ALL
    SELECT target, years_ahead + 1, sum(expected_headcount * rate)
    FROM projection JOIN rates ON job_grade = origin
    WHERE years_ahead < 5 AND target IS NOT NULL GROUP BY target, years_ahead
)
SELECT * FROM projection
