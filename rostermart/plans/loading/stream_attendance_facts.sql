SELECT attendance_id, load_date, employee_id, version_start, department,
       strftime(attendance_date, '%Y%m%d')::INT AS date_sk, hours_worked, is_absent, leave_type
FROM attendance_facts
