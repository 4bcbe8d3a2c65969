SELECT DISTINCT *
FROM (
    SELECT employee_id, load_date, unnest([
        CASE WHEN copies > 1 THEN 'repeated_row' END,
        CASE WHEN department IS NULL THEN 'missing_department' END,
        CASE WHEN job_grade IS NULL THEN 'missing_grade' END,
        CASE WHEN hire_date IS NULL THEN 'missing_hire_date' END,
        CASE WHEN length(department) > 20 THEN 'department_too_long' END,
        CASE WHEN attrition_risk_score < 0 OR attrition_risk_score > 100 THEN 'risk_out_of_range' END,
        CASE WHEN termination_date < hire_date THEN 'exit_before_hire' END,
        CASE WHEN exit_reason != '' AND termination_date IS NULL THEN 'reason_without_exit' END,
        CASE WHEN manager_id != '' AND manager_id NOT IN (SELECT employee_id FROM latest) THEN 'unknown_manager' END
    ]) AS rule_name
    FROM (SELECT *, count(*) OVER (PARTITION BY employee_id, load_date) AS copies FROM stg_employee_master)
)
WHERE rule_name IS NOT NULL
