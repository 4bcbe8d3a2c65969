WITH afterwards AS (
    SELECT month_start, gross FROM dated_payroll_facts WHERE pay_date NOT BETWEEN '2024-10-01' AND '2024-12-31'
    UNION ALL
    SELECT month_start, gross FROM payments SEMI JOIN payroll_facts USING (payroll_id, load_date)
    WHERE pay_date BETWEEN '2024-10-01' AND '2024-12-31'
)
SELECT month_start, rows_before, gross_before, coalesce(rows_after, 0) AS rows_after, gross_after
FROM (
    SELECT month_start, count(*) AS rows_before, sum(gross)::DECIMAL(22, 2) AS gross_before
    FROM dated_payroll_facts GROUP BY ALL
)
LEFT JOIN (
    SELECT month_start, count(*) AS rows_after, sum(gross)::DECIMAL(22, 2) AS gross_after
    FROM afterwards GROUP BY ALL
) USING (month_start)
