SELECT snapshot_date, location, count(*) AS active_headcount,
       rank() OVER (PARTITION BY snapshot_date ORDER BY count(*) DESC)::INT AS region_rank
FROM snapshots
WHERE is_active
GROUP BY snapshot_date, location
