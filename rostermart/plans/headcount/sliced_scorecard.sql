SELECT month_start, department_name, sum(heads)::BIGINT AS active_headcount,
       sum(gross)::DECIMAL(22, 2) AS total_payroll_cost, sum(hours_worked)::DECIMAL(15, 2) AS total_hours
FROM (
    SELECT employee_id, month_start, department_name, 1 AS heads
    FROM snapshots WHERE is_active AND grade_name IN ('G3', 'G4', 'G5')
    UNION ALL BY NAME
    SELECT employee_id, month_start, department_name, gross FROM payroll_facts WHERE grade_name IN ('G3', 'G4', 'G5')
    UNION ALL BY NAME
    SELECT employee_id, month_start, department_name, hours_worked FROM attendance_facts
)
WHERE year(month_start) = 2024 AND employee_id IN (SELECT employee_id FROM latest WHERE gender = 'Female')
  AND coalesce(heads, gross, hours_worked) IS NOT NULL
GROUP BY ALL
