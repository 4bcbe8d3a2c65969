WITH paid AS (
    SELECT employee_id, department, month_start, sum(monthly_salary_usd) AS base, sum(overtime_pay_usd) AS overtime
    FROM payments WHERE gross IS NOT NULL AND pay_date IS NOT NULL GROUP BY ALL
),
earlier AS (SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM paid)
SELECT coalesce(p.month_start, e.month_start) AS month_start, coalesce(p.department, e.department) AS department,
       coalesce(sum(e.base + e.overtime), 0)::DECIMAL(22, 2) AS opening_cost,
       coalesce(sum(p.base + p.overtime) FILTER (e.base IS NULL), 0)::DECIMAL(22, 2) AS newly_paid,
       coalesce(-sum(e.base + e.overtime) FILTER (p.base IS NULL), 0)::DECIMAL(22, 2) AS no_longer_paid,
       coalesce(sum(p.base - e.base), 0)::DECIMAL(22, 2) AS base_pay_change,
       coalesce(sum(p.overtime - e.overtime), 0)::DECIMAL(22, 2) AS overtime_change,
       coalesce(sum(p.base + p.overtime), 0)::DECIMAL(22, 2) AS closing_cost
FROM paid p
FULL JOIN earlier e ON p.month_start = e.month_start AND p.employee_id IS NOT DISTINCT FROM e.employee_id
                   AND p.department IS NOT DISTINCT FROM e.department
WHERE year(coalesce(p.month_start, e.month_start)) = 2024
GROUP BY 1, 2
