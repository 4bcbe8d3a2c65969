WITH monthly AS (SELECT month_start, department_name, count(*) AS absences FROM attendance_facts WHERE is_absent GROUP BY ALL)
SELECT last_day(a.month_start) + 1 AS month_start, a.department_name,
       coalesce(b.absences, 0) / a.absences - 1 AS mom_change_pct
FROM monthly a
LEFT JOIN monthly b ON a.department_name = b.department_name AND last_day(a.month_start) + 1 = b.month_start
WHERE a.month_start BETWEEN '2023-12-01' AND '2024-11-01'
