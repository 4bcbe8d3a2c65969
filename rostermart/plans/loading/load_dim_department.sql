-- Surrogate keys have no fixed values, so they are left out.
SELECT DISTINCT department AS department_id, department AS department_name,
       NULL::VARCHAR AS division, NULL::VARCHAR AS cost_center
FROM stg_employee_master
WHERE department IS NOT NULL
