SELECT payroll_id, p.employee_id, pay_date, effective_start_date, manager_id, location
FROM stg_payroll p ASOF JOIN versions v ON p.employee_id = v.employee_id AND pay_date >= effective_start_date
