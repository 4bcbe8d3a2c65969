SELECT employee_id, count(*) AS approx_rows, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM stg_attendance
WHERE employee_id IS NOT NULL
GROUP BY employee_id
QUALIFY approx_rows >= 0.0075 * total_rows
