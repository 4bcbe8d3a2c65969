SELECT employee_id, department, job_grade, attrition_risk_score, base_salary_usd AS base_salary,
       avg(tenure_days) AS avg_tenure_days, count(*) FILTER (is_active) AS active_months
FROM latest LEFT JOIN snapshots USING (employee_id)
GROUP BY ALL
