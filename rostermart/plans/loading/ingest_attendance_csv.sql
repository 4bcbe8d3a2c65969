SELECT f[1] AS attendance_id, f[2] AS employee_id, f[3]::DATE AS attendance_date, f[4] AS day_of_week,
       f[5] AS month_label, f[6] AS attendance_code, f[7] AS attendance_desc,
       f[8]::DECIMAL(5, 2) AS hours_worked, f[9] AS department, f[10] AS region_name,
       f[11] AS source_system, f[12]::DATE AS load_date
FROM csv_lines
WHERE feed = 'attendance' AND outcome = 'accepted'
