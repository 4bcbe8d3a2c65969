SELECT attendance_code, coalesce(attendance_code = 'A', false) AS is_absent, false AS is_late,
       CASE attendance_code WHEN 'L' THEN 'On Leave' END AS leave_type, count(*) AS records
FROM stg_attendance
GROUP BY attendance_code
