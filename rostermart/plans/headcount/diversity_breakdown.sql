SELECT snapshot_date, grade_name, attribute_name, attribute_value, count(*) AS active_headcount,
       count(*) / sum(count(*)) OVER (PARTITION BY snapshot_date, grade_name, attribute_name) AS share_of_grade
FROM (
    SELECT snapshot_date, grade_name, unnest(['gender', 'ethnicity']) AS attribute_name,
           unnest([gender, ethnicity]) AS attribute_value
    FROM snapshots WHERE is_active
)
GROUP BY 1, 2, 3, 4
