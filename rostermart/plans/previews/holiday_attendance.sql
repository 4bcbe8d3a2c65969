SELECT holiday_date AS full_date, holiday_name, is_holiday_us, is_holiday_uk, count(*) AS records,
       sum(hours_worked)::DECIMAL(15, 2) AS total_hours
FROM stg_attendance JOIN (SELECT DISTINCT * FROM stg_holidays) ON attendance_date = holiday_date
WHERE year(holiday_date) BETWEEN 2015 AND 2030
GROUP BY ALL
