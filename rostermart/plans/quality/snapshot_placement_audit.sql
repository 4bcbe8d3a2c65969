SELECT snapshot_date AS month_end, nullif(count(*) FILTER (is_active), 0) AS active_headcount,
       count(*) FILTER (is_active AND department_name IS DISTINCT FROM department_id) AS in_other_department,
       count(*) FILTER (is_active AND grade_name IS DISTINCT FROM job_grade_id) AS in_other_grade
FROM snapshots s JOIN versions v ON s.employee_id = v.employee_id AND s.version_start = v.effective_start_date
GROUP BY ALL
