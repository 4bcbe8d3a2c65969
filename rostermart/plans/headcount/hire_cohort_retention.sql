SELECT date_trunc('quarter', hire_date)::DATE AS cohort_start, months_after, count(*) AS eligible,
       count(*) FILTER (termination_date IS NULL OR termination_date > hire_date + to_months(months_after)) AS retained,
       retained / eligible AS retention_rate
FROM (SELECT *, unnest([3, 6, 12, 24, 36]) AS months_after FROM latest)
WHERE (termination_date < hire_date) IS NOT TRUE AND hire_date + to_months(months_after) <= DATE '2024-12-31'
GROUP BY 1, 2
