SELECT *,
       total_payroll_cost::DOUBLE / nullif(sum(total_payroll_cost) OVER (PARTITION BY year), 0) AS share_of_year,
       total_payroll_cost::DOUBLE / nullif(sum(total_payroll_cost) OVER (PARTITION BY year, department_name), 0)
           AS share_of_department
FROM (
    SELECT year(pay_date)::INT AS year, department_name, grade_name, sum(gross)::DECIMAL(22, 2) AS total_payroll_cost
    FROM dated_payroll_facts GROUP BY ALL
)
