SELECT month_start, department_name,
       CASE WHEN attendance_date IN (SELECT holiday_date FROM stg_holidays) THEN 'holiday'
            WHEN isodow(attendance_date) > 5 THEN 'weekend' ELSE 'workday' END AS day_type,
       count(*) AS record_count, count(*) FILTER (attendance_code = 'A') AS absent_count,
       count(*) FILTER (attendance_code = 'L') AS leave_count, sum(hours_worked)::DECIMAL(15, 2) AS total_hours,
       absent_count / record_count AS absence_rate
FROM attendance_facts
WHERE year(attendance_date) BETWEEN 2015 AND 2030
GROUP BY 1, 2, 3
