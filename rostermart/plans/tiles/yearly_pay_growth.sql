WITH yearly AS (
    SELECT year(pay_date) AS year, grade_name, sum(gross)::DOUBLE / count(DISTINCT version_id) AS per_head
    FROM dated_payroll_facts GROUP BY ALL
)
SELECT make_date(a.year + 1, 1, 1) AS year_start, a.grade_name, coalesce(b.per_head, 0) / a.per_head - 1 AS yoy_change_pct
FROM yearly a LEFT JOIN yearly b ON a.grade_name = b.grade_name AND a.year + 1 = b.year
WHERE a.per_head != 0 AND a.year = 2023
