SELECT employee_id, version_start, department AS department_id,
       strftime(attendance_date, '%Y%m%d')::INT AS date_sk, hours_worked, is_absent, false AS is_late,
       leave_type
FROM attendance_facts
