SELECT if(feed = 'payroll', 'fact_payroll_monthly', 'fact_attendance_daily') AS fact_name, file_name,
       count(fate) AS source_rows,
       count(*) FILTER (fate = 'rejected') AS rejected_rows,
       count(*) FILTER (fate = 'lost_employee') AS lost_employee,
       count(*) FILTER (fate = 'lost_date') AS lost_date,
       count(*) FILTER (fate = 'lost_department') AS lost_department,
       count(*) FILTER (fate = 'lost_grade') AS lost_grade,
       count(*) FILTER (fate = 'loaded') AS loaded_rows,
       loaded_rows = source_rows AS is_match
FROM (
    SELECT feed, file_name, fate FROM events_after_delivery
    UNION ALL
    SELECT feed, file_name, if(outcome IN ('accepted', 'skipped'), NULL, 'rejected') FROM csv_lines WHERE feed != 'employee'
    UNION ALL
    SELECT unnest(['payroll', 'attendance']), NULL, NULL
)
GROUP BY feed, file_name
