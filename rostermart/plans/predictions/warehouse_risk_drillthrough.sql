WITH tenures AS (
    SELECT employee_id, avg(month_end - hire_date) AS avg_tenure_days,
           bool_or(month_end = '2025-01-31' AND coalesce(termination_date > month_end, true)) AS is_active
    FROM latest_after_delivery JOIN months ON hire_date <= month_end
    WHERE month_end BETWEEN '2024-02-01' AND '2025-01-31' AND department IS NOT NULL AND job_grade IS NOT NULL
    GROUP BY employee_id
), facts AS (
    SELECT employee_id, sum(gross)::DECIMAL(22, 2) AS gross_pay, count(DISTINCT event_date) FILTER (code = 'A') AS absences
    FROM events_after_delivery
    WHERE fate = 'loaded' AND event_date BETWEEN '2024-02-01' AND '2025-01-31'
    GROUP BY employee_id
), listed AS (
    SELECT employee_id, coalesce(department, '') AS department_id, attrition_risk_score, base_salary_usd AS base_salary,
           avg_tenure_days, gross_pay, coalesce(absences, 0) AS absent_days,
           is_active AND attrition_risk_score BETWEEN 0 AND 100 AS is_ranked
    FROM latest_after_delivery LEFT JOIN tenures USING (employee_id) LEFT JOIN facts USING (employee_id)
)
SELECT * EXCLUDE (is_ranked),
       if(is_ranked, rank() OVER (PARTITION BY department_id, is_ranked ORDER BY attrition_risk_score DESC), NULL)::INT
           AS risk_rank
FROM listed
