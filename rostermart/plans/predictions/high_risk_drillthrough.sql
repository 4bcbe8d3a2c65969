SELECT *,
       (SELECT sum(gross)::DECIMAL(22, 2) FROM payments p
        WHERE p.employee_id = listed.employee_id AND year(pay_date) = 2024) AS gross_pay_2024,
       (SELECT count(DISTINCT attendance_date) FROM attendance_records a
        WHERE a.employee_id = listed.employee_id AND year(attendance_date) = 2024 AND attendance_code = 'A')
           AS absent_days_2024
FROM (
    SELECT department,
           row_number() OVER (PARTITION BY department ORDER BY attrition_risk_score DESC, employee_id)::INT AS risk_rank,
           employee_id, attrition_risk_score, base_salary_usd AS base_salary
    FROM staff WHERE department IS NOT NULL AND attrition_risk_score BETWEEN 0 AND 100
    QUALIFY risk_rank <= 20
) listed
