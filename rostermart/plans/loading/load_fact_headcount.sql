SELECT employee_id, strftime(snapshot_date, '%Y%m%d')::INT AS date_sk, version_start,
       department_name AS department_id, grade_name AS job_grade_id, is_active, is_new_hire,
       is_termination, tenure_days
FROM snapshots
