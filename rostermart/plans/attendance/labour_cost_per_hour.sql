WITH paid AS (
    SELECT employee_id, month_start, sum(gross) AS pay FROM payments WHERE gross IS NOT NULL GROUP BY ALL
),
worked AS (
    SELECT employee_id, date_trunc('month', attendance_date)::DATE AS month_start, sum(hours_worked) AS hours
    FROM attendance_records WHERE hours_worked BETWEEN 0 AND 24 GROUP BY ALL
)
SELECT month_start, coalesce(department_id, '') AS department, count(*) AS employee_count,
       sum(pay)::DECIMAL(22, 2) AS total_pay, sum(hours)::DECIMAL(15, 2) AS total_hours,
       sum(pay)::DOUBLE / nullif(sum(hours), 0) AS cost_per_hour
FROM paid JOIN worked USING (employee_id, month_start)
ASOF JOIN versions v ON paid.employee_id = v.employee_id AND last_day(month_start) >= effective_start_date
WHERE year(month_start) BETWEEN 2015 AND 2030
GROUP BY ALL
