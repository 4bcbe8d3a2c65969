SELECT 0 AS loads, count(*) AS staged_rows, 0::BIGINT AS fact_rows FROM stg_payroll
UNION ALL SELECT unnest([1, 2]), 0, count(*) FROM payroll_facts
