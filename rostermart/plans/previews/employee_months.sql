SELECT employee_id, hire_date, month_end AS snapshot_date
FROM latest JOIN months ON hire_date <= month_end AND year(month_end) = 2024
