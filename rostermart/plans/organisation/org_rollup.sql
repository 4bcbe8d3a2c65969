WITH RECURSIVE walks AS (
    SELECT employee_id, employee_id AS reached, [employee_id] AS path FROM latest
    UNION ALL
    SELECT walks.employee_id, m.employee_id, list_append(path, m.employee_id)
    FROM walks JOIN latest e ON reached = e.employee_id JOIN latest m ON nullif(e.manager_id, '') = m.employee_id
    WHERE NOT list_contains(path, m.employee_id)
)
SELECT reached AS manager_id, count(*) AS total_reports, max(len(path) - 1)::INT AS levels_below,
       count(staff.load_date) AS active_reports, sum(staff.base_salary_usd)::DECIMAL(22, 2) AS active_salary,
       count(*) FILTER (year(latest.termination_date) = 2024) AS leavers_2024
FROM walks JOIN latest USING (employee_id) LEFT JOIN staff USING (employee_id)
WHERE len(path) > 1
GROUP BY reached
