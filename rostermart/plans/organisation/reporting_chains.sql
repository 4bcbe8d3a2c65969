WITH RECURSIVE above AS (
    SELECT e.employee_id, m.employee_id AS ancestor
    FROM latest e JOIN latest m ON nullif(e.manager_id, '') = m.employee_id
    UNION
    SELECT above.employee_id, m.employee_id
    FROM above JOIN latest e ON ancestor = e.employee_id JOIN latest m ON nullif(e.manager_id, '') = m.employee_id
),
tops AS (
    SELECT employee_id AS top_id, if(manager_id != '', 'broken', 'rooted') AS status
    FROM latest ANTI JOIN above USING (employee_id)
)
SELECT employee_id,
       coalesce(max(status), if(bool_or(ancestor = employee_id), 'in_cycle', 'under_cycle')) AS chain_status,
       max(top_id) AS top_id, CASE WHEN count(status) > 0 THEN count(ancestor)::INT END AS depth
FROM latest LEFT JOIN above USING (employee_id) LEFT JOIN tops ON top_id = coalesce(ancestor, employee_id)
GROUP BY employee_id
