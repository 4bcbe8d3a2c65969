SELECT age_band, count(*) AS employees, min(date_of_birth) AS earliest_birth, max(date_of_birth) AS latest_birth
FROM profiles
GROUP BY ALL
