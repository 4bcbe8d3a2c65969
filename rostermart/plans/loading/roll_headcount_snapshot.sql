WITH both_moments AS (
    SELECT false AS is_after, snapshot_date, department_name, is_active, is_termination FROM snapshots
    UNION ALL
    SELECT true, month_end, department, coalesce(termination_date > month_end, true),
           termination_date BETWEEN month_start AND month_end
    FROM latest_after_delivery JOIN months ON hire_date <= month_end
    WHERE month_end BETWEEN '2024-01-31' AND '2025-01-31' AND department IS NOT NULL AND job_grade IS NOT NULL
)
SELECT snapshot_date, department_name,
       count(*) FILTER (NOT is_after) AS roster_before,
       count(*) FILTER (NOT is_after AND is_active) AS active_before,
       count(*) FILTER (NOT is_after AND is_termination) AS terminations_before,
       count(*) FILTER (is_after) AS roster_after,
       count(*) FILTER (is_after AND is_active) AS active_after,
       count(*) FILTER (is_after AND is_termination) AS terminations_after
FROM both_moments
GROUP BY ALL
