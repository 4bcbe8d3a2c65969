SELECT exit_reason, count(*) AS employees, attrition_category FROM profiles WHERE exit_reason IS NOT NULL GROUP BY ALL
