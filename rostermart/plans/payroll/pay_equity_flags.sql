SELECT DISTINCT department_id AS department, job_grade_id AS job_grade, gender,
       avg(base_salary) OVER own AS group_avg_salary, avg(base_salary) OVER everyone AS overall_avg_salary,
       (group_avg_salary - overall_avg_salary) / nullif(overall_avg_salary, 0) AS pay_equity_gap_pct,
       overall_avg_salary != 0
           AND 20 * abs(sum(base_salary) OVER own * count(*) OVER everyone
                        - sum(base_salary) OVER everyone * count(*) OVER own)
               >= abs(sum(base_salary) OVER everyone * count(*) OVER own) AS is_flagged
FROM versions JOIN profiles USING (employee_id)
WHERE base_salary IS NOT NULL
WINDOW own AS (PARTITION BY department_id, job_grade_id, gender), everyone AS (PARTITION BY department_id, job_grade_id)
QUALIFY gender IS NOT NULL
