WITH scored AS (
    SELECT attrition_risk_score AS score,
           employee_id IN (SELECT employee_id FROM latest WHERE year(termination_date) = 2024) AS has_left
    FROM (
        SELECT * FROM employee_rows WHERE load_date <= '2023-12-31'
        QUALIFY load_date = max(load_date) OVER (PARTITION BY employee_id)
    )
    WHERE hire_date <= '2023-12-31' AND termination_date IS NULL AND attrition_risk_score BETWEEN 0 AND 100
)
SELECT least(score // 10, 9) * 10 AS band_start, count(*) AS employee_count, count(*) FILTER (has_left) AS leaver_count,
       avg(score) AS avg_score, leaver_count / employee_count AS exit_rate,
       sum(leaver_count) OVER higher / sum(employee_count) OVER higher AS precision_at_band,
       sum(leaver_count) OVER higher / nullif(sum(leaver_count) OVER (), 0) AS recall_at_band
FROM scored
GROUP BY band_start
WINDOW higher AS (ORDER BY band_start DESC)
