SELECT 'dim_department' AS table_name,
       count(DISTINCT department) - (SELECT count(DISTINCT department) FROM employee_rows) AS rows_added
FROM known
UNION ALL
SELECT 'dim_job_grade', count(DISTINCT job_grade) - (SELECT count(*) FROM bands) FROM known
UNION ALL
SELECT 'dim_employee', count(*)
FROM delivered d ANTI JOIN latest l ON d.employee_id = l.employee_id
    AND coalesce(d.department, '') = coalesce(l.department, '')
    AND coalesce(d.job_grade, '') = coalesce(l.job_grade, '')
    AND coalesce(d.manager_id, '') = coalesce(l.manager_id, '')
    AND coalesce(d.region_name, '') = coalesce(l.region_name, '')
UNION ALL
SELECT 'fact_payroll_monthly', count(*) FROM accepted
WHERE feed = 'payroll' AND f[4] >= '1900-01-01' AND f[2] IN (SELECT employee_id FROM known)
  AND f[5] IN (SELECT department FROM known) AND f[7] IN (SELECT job_grade FROM known)
UNION ALL
SELECT 'fact_attendance_daily', count(*) FROM accepted
WHERE feed = 'attendance' AND f[3] >= '1900-01-01' AND f[2] IN (SELECT employee_id FROM known)
  AND f[9] IN (SELECT department FROM known)
