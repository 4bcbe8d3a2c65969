SELECT *, count(*) OVER recent AS weeks_recorded, avg(week_hours) OVER recent AS avg_weekly_hours
FROM (
    SELECT employee_id, date_trunc('week', attendance_date)::DATE AS week_start,
           sum(hours_worked)::DECIMAL(15, 2) AS week_hours
    FROM attendance_records
    WHERE employee_id IS NOT NULL AND year(attendance_date) BETWEEN 2015 AND 2030 AND hours_worked BETWEEN 0 AND 24
    GROUP BY ALL
)
WINDOW recent AS (PARTITION BY employee_id ORDER BY week_start RANGE INTERVAL 16 WEEKS PRECEDING)
