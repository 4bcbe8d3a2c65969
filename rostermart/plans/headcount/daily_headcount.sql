SELECT full_date, department,
       count(*) FILTER (hire_date <= full_date AND coalesce(termination_date > full_date, true)) AS active_headcount,
       count(*) FILTER (hire_date = full_date) AS hires, count(*) FILTER (termination_date = full_date) AS exits
FROM (
    SELECT department, hire_date, termination_date, DATE '2015-01-01' + unnest(range(3653))::INT AS full_date
    FROM latest
    WHERE department IS NOT NULL AND hire_date IS NOT NULL AND (termination_date < hire_date) IS NOT TRUE
)
GROUP BY full_date, department
