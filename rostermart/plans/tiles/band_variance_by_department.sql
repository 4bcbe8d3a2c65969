SELECT year, department_name, avg(per_head) / (SELECT nullif(avg(band_midpoint), 0) FROM bands) - 1 AS salary_variance_pct
FROM (
    SELECT year(pay_date)::INT AS year, department_name, grade_name,
           sum(gross)::DOUBLE / count(DISTINCT version_id) AS per_head
    FROM dated_payroll_facts GROUP BY ALL
)
GROUP BY year, department_name
HAVING avg(per_head) / (SELECT nullif(avg(band_midpoint), 0) FROM bands) IS NOT NULL
