SELECT employee_id, job_grade, base_salary_usd AS base_salary, base_salary / nullif(band_midpoint, 0) AS compa_ratio,
       CASE WHEN base_salary BETWEEN band_min AND band_max THEN 'within'
            WHEN base_salary < band_min THEN 'below' WHEN base_salary > band_max THEN 'above' END AS band_position,
       cume_dist() OVER (PARTITION BY job_grade ORDER BY base_salary) AS peer_percentile
FROM staff JOIN bands USING (job_grade)
WHERE base_salary_usd IS NOT NULL
