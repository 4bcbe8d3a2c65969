WITH parts AS (
    SELECT month_start, department_name, snapshot_date FROM snapshots WHERE is_active
    UNION ALL BY NAME
    SELECT month_start, department_name, gross, coalesce(gross < 0, false)::INT AS reversed FROM payroll_facts
    UNION ALL BY NAME
    SELECT (month_start + INTERVAL 1 YEAR)::DATE AS month_start, department_name, gross AS gross_before
    FROM payroll_facts
    UNION ALL BY NAME
    SELECT month_start, department_name, is_absent::INT AS absent FROM attendance_facts
)
SELECT grouping(department_name) = 1 AS is_total, quarter_start, department_name,
       count(snapshot_date) / nullif(count(DISTINCT snapshot_date), 0) AS avg_active_headcount,
       sum(gross)::DECIMAL(22, 2) AS total_payroll_cost,
       (coalesce(sum(gross), 0) - sum(gross_before))::DOUBLE / nullif(sum(gross_before), 0) AS payroll_yoy_change_pct,
       sum(reversed)::BIGINT AS reversed_payments, avg(absent) AS absence_rate
FROM (SELECT *, date_trunc('quarter', month_start)::DATE AS quarter_start FROM parts WHERE year(month_start) = 2024)
GROUP BY quarter_start, ROLLUP (department_name)
HAVING coalesce(avg_active_headcount, payroll_yoy_change_pct, reversed_payments, absence_rate) IS NOT NULL
