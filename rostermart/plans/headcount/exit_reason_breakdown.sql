SELECT exit_reason, count(*) AS attrition_count, count(DISTINCT employee_id) AS employee_count,
       count(*) / sum(count(*)) OVER () AS share, rank() OVER (ORDER BY count(*) DESC)::INT AS reason_rank
FROM versions JOIN profiles USING (employee_id)
WHERE exit_reason IS NOT NULL
GROUP BY exit_reason
