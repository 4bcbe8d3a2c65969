SELECT attendance_id, employee_id, attendance_date, attendance_code, hours_worked, department, load_date,
       first_load_date, corrections
FROM attendance_records
JOIN (
    SELECT attendance_id, min(load_date) AS first_load_date, count(DISTINCT load_date) - 1 AS corrections
    FROM stg_attendance GROUP BY ALL
) USING (attendance_id)
