SELECT country, quartile, gender, count(*) AS employee_count,
       count(*) / sum(count(*)) OVER (PARTITION BY country, quartile) AS share_of_quartile
FROM (
    SELECT country, gender,
           (4 * (rank() OVER (PARTITION BY country ORDER BY base_salary_usd) - 1)
            // count(*) OVER (PARTITION BY country) + 1)::INT AS quartile
    FROM staff WHERE base_salary_usd > 0 AND country IS NOT NULL
)
GROUP BY country, quartile, gender
