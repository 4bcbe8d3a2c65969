SELECT month_start, gender, count(*) FILTER (is_termination) / count(*) FILTER (is_active) AS attrition_rate_pct
FROM snapshots
GROUP BY ALL
HAVING bool_or(is_termination) AND bool_or(is_active)
