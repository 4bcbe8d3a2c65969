WITH spans AS (
    SELECT department, coalesce(termination_date <= '2024-12-31', false) AS is_exit,
           (if(is_exit, termination_date, DATE '2024-12-31') - hire_date)::INT AS tenure_days
    FROM latest WHERE hire_date <= '2024-12-31' AND (termination_date < hire_date) IS NOT TRUE
)
SELECT department, tenure_days, at_risk, count(*) AS exits,
       product(1 - count(*) / at_risk) OVER (PARTITION BY department ORDER BY tenure_days) AS survival
FROM (SELECT *, count(*) OVER (PARTITION BY department ORDER BY tenure_days DESC) AS at_risk FROM spans)
WHERE is_exit
GROUP BY department, tenure_days, at_risk
