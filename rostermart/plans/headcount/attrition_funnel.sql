SELECT attrition_category, attrition_category_sort AS stage, count(*) AS attrition_count,
       count(DISTINCT employee_id) AS employee_count
FROM versions JOIN profiles USING (employee_id)
WHERE attrition_category IS NOT NULL
GROUP BY ALL
