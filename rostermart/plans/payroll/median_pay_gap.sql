SELECT country, count(*) FILTER (gender = 'Male') AS men, count(*) FILTER (gender = 'Female') AS women,
       median(base_salary_usd::DECIMAL(13, 3)) FILTER (gender = 'Male') AS median_of_men,
       median(base_salary_usd::DECIMAL(13, 3)) FILTER (gender = 'Female') AS median_of_women,
       (median_of_men - median_of_women)::DOUBLE / median_of_men::DOUBLE AS median_gap
FROM staff WHERE base_salary_usd > 0 AND country IS NOT NULL AND gender IN ('Male', 'Female')
GROUP BY country
