SELECT 2024 AS year, department_name, count(DISTINCT version_id) AS active_headcount
FROM snapshots
WHERE is_active
GROUP BY department_name
