SELECT snapshot_date AS month_end, grade_name, gender, sum(if(gender = 'Male', -1, 1))::BIGINT AS headcount_signed
FROM snapshots
WHERE is_active
GROUP BY ALL
