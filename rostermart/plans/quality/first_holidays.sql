SELECT DISTINCT holiday_date AS full_date, dayname(holiday_date) AS day_of_week,
       isodow(holiday_date) > 5 AS is_weekend, is_holiday_us, is_holiday_uk, holiday_name
FROM stg_holidays
WHERE year(holiday_date) BETWEEN 2015 AND 2030
ORDER BY full_date
LIMIT 15
