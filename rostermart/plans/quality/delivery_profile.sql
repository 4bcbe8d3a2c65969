SELECT feed, load_date, count(*) AS delivered_rows, count(*) - count(DISTINCT id) AS repeated_rows,
       count(DISTINCT id) FILTER (is_new) AS new_records, count(DISTINCT id) FILTER (NOT is_new) AS corrections,
       count(DISTINCT id) FILTER (is_new AND day IS NULL) AS undated_records,
       count(DISTINCT id) FILTER (is_new AND load_date - day > 14) AS late_records
FROM (
    SELECT *, load_date = min(load_date) OVER (PARTITION BY feed, id) AS is_new
    FROM (
        SELECT 'payroll' AS feed, payroll_id AS id, pay_date AS day, load_date FROM stg_payroll
        UNION ALL SELECT 'attendance', attendance_id, attendance_date, load_date FROM stg_attendance
    )
)
GROUP BY ALL
