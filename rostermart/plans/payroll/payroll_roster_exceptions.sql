WITH paid AS (
    SELECT employee_id, month_start, count(*) AS payment_count, sum(net_pay_usd)::DECIMAL(22, 2) AS net_pay
    FROM payments WHERE employee_id IS NOT NULL AND year(pay_date) IN (2023, 2024) GROUP BY ALL
)
SELECT employee_id, month_start,
       CASE WHEN load_date IS NULL THEN 'unknown_employee'
            WHEN hire_date > last_day(month_start) THEN 'paid_before_hire'
            WHEN termination_date < month_start THEN 'paid_after_exit' END AS finding,
       payment_count, net_pay
FROM paid LEFT JOIN latest USING (employee_id)
WHERE finding IS NOT NULL
UNION ALL
SELECT employee_id, month_start, 'employed_unpaid', 0, NULL
FROM latest
JOIN months ON hire_date <= month_start AND coalesce(termination_date > month_end, true)
ANTI JOIN paid USING (employee_id, month_start)
WHERE year(month_start) IN (2023, 2024)
