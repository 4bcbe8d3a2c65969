SELECT load_date, staged_rows, coalesce(facts, 0) AS loaded_rows,
       staged_rows - loaded_rows AS dropped_rows, gross_pay
FROM (SELECT load_date, count(*) AS staged_rows FROM stg_payroll GROUP BY ALL)
LEFT JOIN (
    SELECT load_date, count(*) AS facts, sum(gross)::DECIMAL(22, 2) AS gross_pay FROM payroll_facts GROUP BY ALL
) USING (load_date)
