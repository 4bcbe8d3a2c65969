WITH recorded AS (
    SELECT employee_id, attendance_date, bool_or(attendance_code = 'A') AS is_absent,
           row_number() OVER (PARTITION BY employee_id ORDER BY attendance_date) AS place
    FROM attendance_records WHERE employee_id IS NOT NULL AND attendance_date IS NOT NULL
    GROUP BY employee_id, attendance_date
)
SELECT employee_id, min(attendance_date) AS start_date, max(attendance_date) AS end_date, count(*) AS absent_days,
       row_number() OVER (PARTITION BY employee_id ORDER BY spell)::INT AS spell_no
FROM (
    SELECT *, place - row_number() OVER (PARTITION BY employee_id ORDER BY place) AS spell
    FROM recorded WHERE is_absent
)
GROUP BY employee_id, spell
