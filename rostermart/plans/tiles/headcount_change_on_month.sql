WITH heads AS (
    SELECT month_start, grade_name, count(*) AS active FROM two_years_of_snapshots WHERE is_active GROUP BY ALL
)
SELECT last_day(a.month_start) + 1 AS month_start, a.grade_name, coalesce(b.active, 0) - a.active AS mom_change
FROM heads a LEFT JOIN heads b ON a.grade_name = b.grade_name AND last_day(a.month_start) + 1 = b.month_start
WHERE year(last_day(a.month_start) + 1) = 2024
