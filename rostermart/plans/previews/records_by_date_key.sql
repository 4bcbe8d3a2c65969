SELECT strftime(attendance_date, '%Y%m%d')::INT AS date_sk, count(*) AS records FROM stg_attendance GROUP BY ALL
