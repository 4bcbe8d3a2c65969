SELECT date_trunc('quarter', snapshot_date)::DATE AS quarter_start, department_name,
       sum(if(is_termination, -1, 1))::BIGINT AS net_headcount_change
FROM snapshots
WHERE is_termination OR is_active AND is_new_hire
GROUP BY ALL
