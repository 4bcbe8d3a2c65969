SELECT employee_id, exit_reason, attrition_category_sort AS stage FROM profiles WHERE stage IS NOT NULL
