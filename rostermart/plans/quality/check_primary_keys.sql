SELECT *, count(*) AS row_count
FROM (
    SELECT 'fact_payroll_monthly' AS table_name, employee_id, month_start AS period_start FROM payroll_facts
    UNION ALL SELECT 'fact_attendance_daily', employee_id, attendance_date FROM attendance_facts
)
GROUP BY ALL
HAVING count(*) > 1
