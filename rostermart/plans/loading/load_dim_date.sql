SELECT strftime(full_date, '%Y%m%d')::INT AS date_sk, full_date, year(full_date)::INT AS year,
       quarter(full_date)::INT AS quarter, month(full_date)::INT AS month,
       monthname(full_date) AS month_name, dayname(full_date) AS day_of_week,
       isodow(full_date) > 5 AS is_weekend, year(full_date)::INT AS fiscal_year,
       quarter(full_date)::INT AS fiscal_quarter, week(full_date)::INT AS week_number,
       holiday_date IS NOT NULL AS is_holiday,
       if(holiday_date IS NULL, false, is_holiday_us) AS is_holiday_us,
       if(holiday_date IS NULL, false, is_holiday_uk) AS is_holiday_uk, holiday_name
FROM days LEFT JOIN (SELECT DISTINCT * FROM stg_holidays) ON full_date = holiday_date
