SELECT bin_no, lower_bound, upper_bound, count(attrition_risk_score) AS employees
FROM (
    SELECT n::INT AS bin_no, if(n > 0, 10 * (n - 1), NULL)::INT AS lower_bound,
           if(n < 11, 10 * n, NULL)::INT AS upper_bound
    FROM range(12) numbers(n)
)
LEFT JOIN latest
    ON bin_no = CASE WHEN attrition_risk_score < 0 THEN 0 WHEN attrition_risk_score > 100 THEN 11
                     WHEN attrition_risk_score = 100 THEN 10 ELSE attrition_risk_score // 10 + 1 END
GROUP BY ALL
