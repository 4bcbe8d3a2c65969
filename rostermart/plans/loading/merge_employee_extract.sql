WITH seen AS (
    SELECT employee_id, min(load_date) AS first_seen, max(load_date) AS last_seen,
           max(last_seen) OVER () AS newest
    FROM employee_rows GROUP BY employee_id
)
SELECT employee_id,
       CASE WHEN last_seen < newest THEN 'missing' WHEN first_seen = newest THEN 'new'
            WHEN max(opened_on) = newest THEN 'changed' ELSE 'unchanged' END AS merge_action,
       count(*) AS version_count, max(effective_start_date) AS current_start_date
FROM versions JOIN seen USING (employee_id)
GROUP BY employee_id, first_seen, last_seen, newest
