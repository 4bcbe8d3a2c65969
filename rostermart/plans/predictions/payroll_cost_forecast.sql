WITH monthly AS (
    SELECT department, job_grade, datediff('month', DATE '2023-01-01', pay_date) AS x, sum(gross)::DOUBLE AS y
    FROM payments
    WHERE gross IS NOT NULL AND department IS NOT NULL AND job_grade IS NOT NULL AND year(pay_date) IN (2023, 2024)
    GROUP BY ALL
),
trends AS (
    SELECT department, job_grade, count(*) AS months_used, avg(x) AS mean_x, avg(y) AS mean_y,
           covar_pop(y, x) / var_pop(x) AS slope
    FROM monthly GROUP BY ALL HAVING count(*) >= 6 AND max(x) = 23
)
SELECT department, job_grade, make_date(2025, month, 1) AS month_start, months_used,
       mean_y + slope * (23 + month - mean_x) AS forecast_cost
FROM (SELECT *, unnest(range(1, 7)) AS month FROM trends)
