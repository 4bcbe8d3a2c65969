WITH paid AS (
    SELECT employee_id, month_start, sum(monthly_salary_usd)::DECIMAL(22, 2) AS base_pay
    FROM payments WHERE monthly_salary_usd IS NOT NULL AND year(pay_date) BETWEEN 2015 AND 2030 GROUP BY ALL
)
SELECT a.*, b.month_start AS previous_month_start, b.base_pay AS previous_base_pay,
       CASE WHEN b.base_pay > 0 THEN (a.base_pay - b.base_pay)::DOUBLE / b.base_pay END AS change_pct
FROM paid a ASOF JOIN paid b ON a.employee_id = b.employee_id AND a.month_start > b.month_start
WHERE a.base_pay != b.base_pay
