SELECT snapshot_date, department_name, grade_name, nullif(count(*) FILTER (is_termination), 0) AS terminations_mtd,
       sum(terminations_mtd) OVER (PARTITION BY department_name, grade_name ORDER BY snapshot_date)::BIGINT
           AS terminations_ytd
FROM snapshots
GROUP BY snapshot_date, department_name, grade_name
