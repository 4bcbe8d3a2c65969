SELECT feed, date_trunc('month', day)::DATE AS month_start, count(*) AS matched_rows,
       count(*) FILTER (day < first_seen) AS backdated_rows,
       count(*) FILTER (day = effective_start_date) AS change_day_rows,
       count(*) FILTER (NOT is_current) AS past_version_rows,
       count(*) FILTER (coalesce(department, '') != coalesce(department_id, '')) AS other_department_rows
FROM (
    SELECT 'payroll' AS feed, employee_id, pay_date AS day, department FROM stg_payroll
    UNION ALL SELECT 'attendance', employee_id, attendance_date, department FROM stg_attendance
) r
JOIN (SELECT employee_id, min(load_date) AS first_seen FROM employee_rows GROUP BY ALL) USING (employee_id)
ASOF JOIN versions v ON r.employee_id = v.employee_id AND day >= effective_start_date
WHERE year(day) BETWEEN 2015 AND 2030
GROUP BY 1, 2
