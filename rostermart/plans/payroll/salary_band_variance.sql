WITH grades AS (
    SELECT year(pay_date)::INT AS year, grade_name, sum(gross)::DOUBLE / count(DISTINCT version_id) AS avg_salary
    FROM dated_payroll_facts GROUP BY ALL
)
SELECT *, (avg_salary - band_midpoint) / nullif(band_midpoint, 0) AS salary_variance_pct
FROM (
    SELECT grades.*, band_midpoint FROM grades JOIN bands ON grade_name = job_grade
    UNION ALL
    SELECT year, NULL, avg(avg_salary), (SELECT avg(band_midpoint) FROM bands) FROM grades GROUP BY year
)
