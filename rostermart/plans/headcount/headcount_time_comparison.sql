WITH quarters AS (
    SELECT date_trunc('quarter', snapshot_date)::DATE AS quarter_start, department_name,
           nullif(count(DISTINCT version_id) FILTER (is_active), 0) AS heads
    FROM two_years_of_snapshots GROUP BY ALL
),
month_ends AS (
    SELECT snapshot_date, department_name, count(*) AS heads FROM two_years_of_snapshots WHERE is_active GROUP BY ALL
)
SELECT q.quarter_start, q.department_name, q.heads AS current_period, y.heads AS prior_period,
       coalesce(q.heads, 0) - y.heads AS yoy_change, yoy_change / y.heads AS yoy_change_pct,
       m.heads AS prior_month, coalesce(q.heads, 0) - m.heads AS mom_change, mom_change / m.heads AS mom_change_pct
FROM quarters q
LEFT JOIN quarters y
    ON y.department_name = q.department_name AND y.quarter_start + INTERVAL 1 YEAR = q.quarter_start
LEFT JOIN month_ends m ON m.department_name = q.department_name AND m.snapshot_date + 1 = q.quarter_start
