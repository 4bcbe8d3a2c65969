WITH paid AS (SELECT * FROM payroll_facts WHERE month_start = '2024-12-01')
SELECT nullif(count(*) FILTER (is_active), 0) AS active_headcount,
       nullif(count(*) FILTER (is_active AND is_new_hire), 0) AS new_hires_mtd,
       nullif(count(*) FILTER (is_termination), 0) AS terminations_mtd,
       terminations_mtd / active_headcount AS attrition_rate_pct,
       avg(tenure_days) FILTER (is_active) / 365 AS avg_tenure_years,
       (SELECT sum(gross)::DECIMAL(22, 2) FROM paid) AS total_payroll_cost,
       (SELECT sum(overtime_pay_usd)::DOUBLE / nullif(sum(gross), 0) FROM paid) AS overtime_pct
FROM snapshots
WHERE snapshot_date = '2024-12-31'
