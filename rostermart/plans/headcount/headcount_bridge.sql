WITH placed AS (
    SELECT e.employee_id, month_end AS day, coalesce(department_id, '') AS department
    FROM (
        SELECT employee_id, month_end
        FROM latest JOIN months ON hire_date <= month_end AND coalesce(termination_date > month_end, true)
        WHERE month_end BETWEEN '2023-12-31' AND '2024-12-31'
    ) e
    ASOF JOIN versions v ON e.employee_id = v.employee_id AND month_end >= effective_start_date
),
steps AS (
    SELECT coalesce(b.day, last_day(a.day + 1)) AS month_end, a.department AS earlier, b.department AS later,
           unnest(list_distinct([a.department, b.department])) AS department
    FROM placed a FULL JOIN placed b ON a.employee_id = b.employee_id AND last_day(a.day + 1) = b.day
)
SELECT month_end, department, count(*) FILTER (earlier = department) AS opening,
       count(*) FILTER (earlier IS NULL) AS joiners, count(*) FILTER (later IS NULL) AS leavers,
       count(*) FILTER (earlier != department) AS transfers_in,
       count(*) FILTER (later != department) AS transfers_out, count(*) FILTER (later = department) AS closing
FROM steps
WHERE year(month_end) = 2024
GROUP BY month_end, department
