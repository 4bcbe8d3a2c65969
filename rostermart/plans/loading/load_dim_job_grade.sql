-- Surrogate keys have no fixed values, so they are left out.
SELECT job_grade AS job_grade_id, job_grade AS grade_name, grade_level, band_min AS salary_band_min,
       band_max AS salary_band_max
FROM bands
