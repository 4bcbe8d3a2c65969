SELECT employee_id, count(*) FILTER (starts_spell) AS spell_count, count(*) AS absent_days,
       spell_count * spell_count * absent_days AS score
FROM (
    SELECT *, NOT lag(is_absent, 1, false) OVER (PARTITION BY employee_id ORDER BY attendance_date) AS starts_spell
    FROM (
        SELECT employee_id, attendance_date, coalesce(bool_or(attendance_code = 'A'), false) AS is_absent
        FROM attendance_records WHERE employee_id IS NOT NULL AND year(attendance_date) = 2024 GROUP BY ALL
    )
)
WHERE is_absent GROUP BY employee_id
