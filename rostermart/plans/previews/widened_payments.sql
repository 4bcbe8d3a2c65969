SELECT *, count(*) AS payments
FROM (
    SELECT load_date, CASE WHEN load_date = max(load_date) OVER () THEN payroll_status END AS payroll_status
    FROM stg_payroll
)
GROUP BY ALL
