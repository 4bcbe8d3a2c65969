WITH placed AS (SELECT * FROM employee_rows WHERE department != '')
SELECT year(b.load_date)::INT AS year, a.department AS from_department, b.department AS to_department,
       count(*) AS moves, count(DISTINCT b.employee_id) AS employees,
       count(*) FILTER (coalesce(a.job_grade, '') != coalesce(b.job_grade, '')) AS with_grade_change
FROM placed b ASOF JOIN placed a ON b.employee_id = a.employee_id AND b.load_date > a.load_date
WHERE a.department != b.department
GROUP BY ALL
