WITH dated AS (
    SELECT 'fact_payroll_monthly' AS fact_name, pay_date AS day FROM payroll_facts
    UNION ALL SELECT 'fact_attendance_daily', attendance_date FROM attendance_facts
    UNION ALL SELECT 'fact_headcount_snapshot', snapshot_date FROM snapshots
),
foreign_keys AS (
    SELECT fact_name, unnest(['employee_sk', 'department_sk', 'date_sk', 'job_grade_sk'][1:keys]) AS column_name
    FROM (VALUES ('fact_payroll_monthly', 4), ('fact_attendance_daily', 3), ('fact_headcount_snapshot', 4))
         facts(fact_name, keys)
)
SELECT fact_name, column_name, count(day) AS checked_rows,
       count(day) FILTER (column_name = 'date_sk' AND year(day) NOT BETWEEN 2015 AND 2030) AS orphan_rows,
       count(DISTINCT day) FILTER (column_name = 'date_sk' AND year(day) NOT BETWEEN 2015 AND 2030) AS orphan_keys
FROM foreign_keys LEFT JOIN dated USING (fact_name)
GROUP BY fact_name, column_name
