SELECT 'dim_date' AS table_name, count(*) AS row_count FROM days
UNION ALL SELECT 'dim_department', count(DISTINCT department) FROM stg_employee_master
UNION ALL SELECT 'dim_job_grade', count(DISTINCT job_grade) FROM stg_employee_master
UNION ALL SELECT 'dim_employee', count(*) FROM versions
UNION ALL SELECT 'fact_payroll_monthly', count(*) FROM payroll_facts
UNION ALL SELECT 'fact_attendance_daily', count(*) FROM attendance_facts
UNION ALL SELECT 'fact_headcount_snapshot', count(*) FROM snapshots
