SELECT month_start, department_name,
       make_date(year(month_start) - (month(month_start) < 4)::INT, 4, 1) AS fiscal_year_start,
       [4, 1, 2, 3][quarter(month_start)] AS fiscal_quarter, sum(gross)::DECIMAL(22, 2) AS payroll_cost,
       sum(payroll_cost) OVER (PARTITION BY department_name, fiscal_year_start ORDER BY month_start)::DECIMAL(22, 2)
           AS fiscal_ytd_cost
FROM dated_payroll_facts
GROUP BY month_start, department_name
