SELECT attendance_date, department, count(*) AS record_count,
       count(*) FILTER (attendance_code = 'A') AS absent_count,
       count(*) FILTER (attendance_code = 'L') AS leave_count, absent_count / record_count AS absence_rate
FROM (
    SELECT DISTINCT * FROM stg_attendance WHERE load_date - attendance_date BETWEEN 0 AND 14
    QUALIFY load_date = max(load_date) OVER (PARTITION BY attendance_id, attendance_date)
)
GROUP BY attendance_date, department
