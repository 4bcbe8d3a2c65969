SELECT employee_id, full_date AS missing_date
FROM latest JOIN days ON full_date >= hire_date AND coalesce(full_date < termination_date, true)
WHERE year(full_date) = 2024 AND isodow(full_date) <= 5 AND full_date NOT IN (SELECT holiday_date FROM stg_holidays)
  AND employee_id IN (SELECT employee_id FROM attendance_records WHERE year(attendance_date) = 2024)
EXCEPT
SELECT employee_id, attendance_date FROM attendance_records
