SELECT date_trunc('year', attendance_date)::DATE AS year_start, department_name,
       sum(hours_worked)::DECIMAL(15, 2) AS current_period
FROM attendance_facts
WHERE year(attendance_date) BETWEEN 2015 AND 2030 AND hours_worked IS NOT NULL
GROUP BY ALL
