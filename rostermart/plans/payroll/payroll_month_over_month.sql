SELECT (month_start + to_months(months_later))::DATE AS month_start, department_name, grade_name,
       sum(gross) FILTER (months_later = 0)::DECIMAL(22, 2) AS current_period,
       sum(gross) FILTER (months_later = 1)::DECIMAL(22, 2) AS prior_month,
       (coalesce(current_period, 0) - prior_month)::DECIMAL(22, 2) AS mom_change,
       mom_change::DOUBLE / nullif(prior_month, 0) AS mom_change_pct
FROM (SELECT *, unnest([0, 1]) AS months_later FROM dated_payroll_facts WHERE gross IS NOT NULL)
WHERE year(pay_date + to_months(months_later)) <= 2030
GROUP BY 1, 2, 3
