SELECT month_start, grade_name, count(*) AS new_hires_mtd FROM snapshots WHERE is_active AND is_new_hire GROUP BY ALL
