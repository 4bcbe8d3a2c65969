SELECT age_band, profiles.gender, count(*) AS active_headcount,
       if(profiles.gender = 'Male', -count(*), count(*)) AS headcount_signed
FROM snapshots JOIN profiles USING (employee_id)
WHERE snapshot_date = '2024-12-31' AND is_active
GROUP BY age_band, profiles.gender
