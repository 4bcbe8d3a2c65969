WITH quarters AS (
    SELECT date_trunc('quarter', pay_date)::DATE AS starts, department_name, sum(overtime_pay_usd) AS overtime
    FROM dated_payroll_facts WHERE overtime_pay_usd IS NOT NULL GROUP BY ALL
)
SELECT (a.starts + INTERVAL 1 YEAR)::DATE AS quarter_start, a.department_name,
       (coalesce(b.overtime, 0) - a.overtime)::DECIMAL(23, 2) AS yoy_change
FROM quarters a
LEFT JOIN quarters b ON a.department_name = b.department_name AND a.starts + INTERVAL 1 YEAR = b.starts
WHERE year(a.starts) = 2023
