SELECT snapshot_date, department_name, grade_name, count(*) FILTER (is_termination) AS terminations,
       100 * sum(terminations) OVER department / nullif(sum(count(*) FILTER (is_active)) OVER department, 0)
           AS attrition_rate_pct
FROM snapshots
GROUP BY snapshot_date, department_name, grade_name
WINDOW department AS (PARTITION BY snapshot_date, department_name)
