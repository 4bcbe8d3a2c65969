WITH moments(moment, known_until) AS (VALUES ('before', DATE '2023-12-31'), ('after', DATE '9999-12-31')),
fates AS (
    SELECT fact_name, moment,
           CASE WHEN NOT EXISTS (FROM employee_rows e WHERE e.employee_id = r.employee_id AND load_date <= known_until)
                     THEN 'employee'
                WHEN day IS NULL OR day < '1900-01-01' THEN 'date'
                WHEN NOT EXISTS (FROM employee_rows e WHERE e.department = r.department AND load_date <= known_until)
                     THEN 'department'
                WHEN fact_name = 'fact_payroll_monthly'
                     AND NOT EXISTS (FROM employee_rows e WHERE e.job_grade = r.job_grade AND load_date <= known_until)
                     THEN 'grade'
           END AS lost
    FROM (
        SELECT 'fact_payroll_monthly' AS fact_name, employee_id, pay_date AS day, department, job_grade FROM stg_payroll
        UNION ALL
        SELECT 'fact_attendance_daily', employee_id, attendance_date, department, NULL FROM stg_attendance
    ) r, moments
)
SELECT fact_name, moment, count(*) AS source_rows,
       count(*) FILTER (lost = 'employee') AS lost_employee, count(*) FILTER (lost = 'date') AS lost_date,
       count(*) FILTER (lost = 'department') AS lost_department, count(*) FILTER (lost = 'grade') AS lost_grade,
       count(*) FILTER (lost IS NULL) AS loaded_rows
FROM fates GROUP BY ALL
