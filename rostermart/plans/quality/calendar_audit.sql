SELECT count(*) AS total_dates, count(holiday_date) AS total_holiday_flags,
       count(*) FILTER (is_holiday_us) AS us_holidays, count(*) FILTER (is_holiday_uk) AS uk_holidays
FROM days LEFT JOIN (SELECT DISTINCT * FROM stg_holidays) ON full_date = holiday_date
