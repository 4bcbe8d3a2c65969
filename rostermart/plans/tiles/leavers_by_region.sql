SELECT attrition_category, location, count(*) AS attrition_count
FROM versions JOIN profiles USING (employee_id)
WHERE attrition_category IS NOT NULL
GROUP BY ALL
