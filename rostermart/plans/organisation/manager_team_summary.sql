SELECT manager_id,
       CASE WHEN manager_id IN (SELECT employee_id FROM staff) THEN 'active'
            WHEN manager_id IN (SELECT employee_id FROM latest) THEN 'inactive' ELSE 'unknown' END AS manager_status,
       count(*) FILTER (is_active) AS direct_reports, count(*) FILTER (year(termination_date) = 2024) AS leavers_2024,
       sum(base_salary_usd) FILTER (is_active)::DECIMAL(22, 2) AS team_salary,
       avg(attrition_risk_score) FILTER (is_active AND attrition_risk_score BETWEEN 0 AND 100) AS avg_risk_score
FROM (SELECT *, employee_id IN (SELECT employee_id FROM staff) AS is_active FROM latest)
WHERE manager_id NOT IN ('', employee_id) AND (is_active OR year(termination_date) = 2024)
GROUP BY manager_id
