WITH source AS (
    SELECT 'fact_payroll_monthly' AS fact_name, employee_id, pay_date AS day, department, job_grade
    FROM stg_payroll
    UNION ALL SELECT 'fact_attendance_daily', employee_id, attendance_date, department, NULL FROM stg_attendance
    UNION ALL SELECT 'fact_headcount_snapshot', employee_id, month_end, department, job_grade
    FROM latest JOIN months ON hire_date <= month_end AND year(month_end) = 2024
),
fates AS (
    SELECT fact_name,
           CASE WHEN (employee_id IN (SELECT employee_id FROM latest)) IS NOT TRUE THEN 'employee'
                WHEN day IS NULL OR day < '1900-01-01' THEN 'date'
                WHEN (department IN (SELECT department FROM employee_rows)) IS NOT TRUE THEN 'department'
                WHEN (job_grade IN (SELECT job_grade FROM bands)) IS NOT TRUE
                     AND fact_name != 'fact_attendance_daily' THEN 'grade'
                ELSE 'loaded' END AS fate
    FROM source
)
SELECT fact_name, count(fate) AS source_rows, count(*) FILTER (fate = 'employee') AS lost_employee,
       count(*) FILTER (fate = 'date') AS lost_date, count(*) FILTER (fate = 'department') AS lost_department,
       count(*) FILTER (fate = 'grade') AS lost_grade, count(*) FILTER (fate = 'loaded') AS loaded_rows,
       loaded_rows = source_rows AS is_match
FROM (VALUES ('fact_payroll_monthly'), ('fact_attendance_daily'), ('fact_headcount_snapshot')) facts(fact_name)
LEFT JOIN fates USING (fact_name)
GROUP BY fact_name
