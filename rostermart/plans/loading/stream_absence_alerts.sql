WITH absent AS (SELECT DISTINCT employee_id, attendance_date FROM attendance_records WHERE attendance_code = 'A')
SELECT a.employee_id, a.attendance_date AS alert_date, count(*) AS absent_days_30,
       min(b.attendance_date) AS first_absent_date
FROM absent a JOIN absent b
    ON a.employee_id = b.employee_id AND a.attendance_date - b.attendance_date BETWEEN 0 AND 29
GROUP BY ALL
HAVING count(*) >= 5
