SELECT year, department_name, count(per_head) AS grades_paid, avg(per_head) AS avg_salary_by_grade
FROM (
    SELECT year(pay_date)::INT AS year, department_name, grade_name,
           sum(gross)::DOUBLE / count(DISTINCT version_id) AS per_head
    FROM dated_payroll_facts GROUP BY ALL
)
GROUP BY ALL
