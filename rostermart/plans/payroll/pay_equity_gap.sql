WITH counted AS (SELECT gender, base_salary FROM versions JOIN profiles USING (employee_id)),
genders AS (SELECT gender, count(*) AS version_count, avg(base_salary) AS group_avg_salary FROM counted GROUP BY ALL)
SELECT *, (group_avg_salary - overall_avg_salary) / nullif(overall_avg_salary, 0) AS pay_equity_gap_pct
FROM (
    SELECT *, (SELECT avg(base_salary) FROM counted) AS overall_avg_salary
    FROM (
        SELECT false AS is_total, * FROM genders
        UNION ALL SELECT true, NULL, coalesce(sum(version_count), 0)::BIGINT, avg(group_avg_salary) FROM genders
    )
)
