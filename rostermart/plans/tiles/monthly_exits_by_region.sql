SELECT month_start, location, count(*) AS terminations_mtd FROM snapshots WHERE is_termination GROUP BY ALL
