SELECT bin_no, lower_bound, upper_bound, count(base_salary_usd) AS employee_count
FROM (
    SELECT n::INT AS bin_no, if(n > 0, 10000 * (n - 1), NULL)::DECIMAL(12, 2) AS lower_bound,
           if(n < 31, 10000 * n, NULL)::DECIMAL(12, 2) AS upper_bound
    FROM range(32) numbers(n)
)
LEFT JOIN staff ON coalesce(base_salary_usd >= lower_bound, true) AND coalesce(base_salary_usd < upper_bound, true)
GROUP BY ALL
