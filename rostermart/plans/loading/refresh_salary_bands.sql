SELECT job_grade AS job_grade_id, band_min AS old_band_min, band_max AS old_band_max,
       if(is_listed, least_now, band_min) AS salary_band_min,
       if(is_listed, greatest_now, band_max) AS salary_band_max, is_listed IS NOT NULL AS is_refreshed
FROM bands
LEFT JOIN (
    SELECT job_grade, true AS is_listed, min(base_salary_usd) AS least_now, max(base_salary_usd) AS greatest_now
    FROM employee_rows WHERE load_date = (SELECT max(load_date) FROM employee_rows) GROUP BY job_grade
) USING (job_grade)
