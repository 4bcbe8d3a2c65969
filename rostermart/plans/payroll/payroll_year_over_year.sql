SELECT (month_start + to_years(years_later))::DATE AS month_start, department_name,
       sum(gross) FILTER (years_later = 0)::DECIMAL(22, 2) AS current_period,
       sum(gross) FILTER (years_later = 1)::DECIMAL(22, 2) AS prior_period,
       (coalesce(current_period, 0) - prior_period)::DECIMAL(22, 2) AS yoy_change,
       yoy_change::DOUBLE / nullif(prior_period, 0) AS yoy_change_pct
FROM (SELECT *, unnest([0, 1]) AS years_later FROM dated_payroll_facts WHERE gross IS NOT NULL)
WHERE year(pay_date) + years_later <= 2030
GROUP BY 1, 2
