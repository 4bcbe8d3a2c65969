WITH earlier_rows AS (
    SELECT * FROM employee_rows
    WHERE load_date IS DISTINCT FROM (SELECT max(load_date) FROM employee_rows WHERE load_date < '2024-01-01')
), earlier_versions AS (
    SELECT employee_id,
           if(row_number() OVER (PARTITION BY employee_id ORDER BY load_date) = 1, DATE '1900-01-01', load_date)
               AS earlier_start
    FROM (
        SELECT employee_id, load_date, [coalesce(department, ''), coalesce(job_grade, ''), coalesce(manager_id, ''),
                                        coalesce(region_name, '')] AS tracked
        FROM earlier_rows
        QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY employee_id ORDER BY load_date)
    )
), facts AS (
    SELECT 'payroll' AS fact, employee_id, version_start, pay_date AS event_date,
           department IN (SELECT department FROM earlier_rows) AND job_grade IN (SELECT job_grade FROM earlier_rows)
               AS was_stored
    FROM payroll_facts
    UNION ALL
    SELECT 'attendance', employee_id, version_start, attendance_date, department IN (SELECT department FROM earlier_rows)
    FROM attendance_facts
    UNION ALL
    SELECT 'snapshot', employee_id, version_start, snapshot_date, NULL FROM snapshots
), counts AS (
    SELECT f.employee_id, version_start AS effective_start_date,
           count(*) FILTER (fact = 'payroll') AS payments, count(*) FILTER (fact = 'attendance') AS records,
           count(*) FILTER (fact = 'snapshot') AS month_ends,
           count(*) FILTER (was_stored AND earlier_start != version_start) AS moved
    FROM facts f ASOF LEFT JOIN earlier_versions e ON f.employee_id = e.employee_id AND event_date >= earlier_start
    GROUP BY ALL
)
SELECT v.employee_id, effective_start_date, effective_end_date, is_current, department_id, job_grade_id, manager_id,
       location, earlier_start IS NULL AS is_new_start, coalesce(payments, 0) AS payroll_rows,
       coalesce(records, 0) AS attendance_rows, coalesce(month_ends, 0) AS snapshot_rows, coalesce(moved, 0) AS moved_rows
FROM versions v
LEFT JOIN counts USING (employee_id, effective_start_date)
LEFT JOIN earlier_versions e ON v.employee_id = e.employee_id AND effective_start_date = earlier_start
