WITH kept AS (SELECT *, year(pay_date) AS year FROM payments WHERE gross > 0 AND year(pay_date) BETWEEN 2015 AND 2030),
quartiles AS (
    SELECT job_grade, year, list(gross ORDER BY gross)[ceil(count(*) / 4)::INT]::DECIMAL(13, 2) AS lower_quartile,
           list(gross ORDER BY gross)[ceil(3 * count(*) / 4)::INT]::DECIMAL(13, 2) AS upper_quartile
    FROM kept GROUP BY ALL
)
SELECT payroll_id, employee_id, pay_date, job_grade, gross::DECIMAL(13, 2) AS gross_pay, lower_quartile, upper_quartile
FROM kept JOIN quartiles USING (job_grade, year)
WHERE gross > upper_quartile + 3 * (upper_quartile - lower_quartile)
