SELECT quarter, department_name, nullif(count(DISTINCT version_id) FILTER (is_active), 0) AS active_headcount,
       nullif(count(DISTINCT employee_id) FILTER (is_active), 0) AS active_employees,
       nullif(count(*) FILTER (is_termination), 0) AS terminations,
       CASE WHEN grouping(quarter, department_name) = 0 THEN terminations / active_headcount END
           AS attrition_rate_pct
FROM (SELECT *, quarter(snapshot_date)::INT AS quarter FROM snapshots)
GROUP BY CUBE (quarter, department_name)
