-- Tables that the statements of several jobs have in common.
WITH
employee_rows AS (SELECT DISTINCT * FROM stg_employee_master),
latest AS (
    SELECT * FROM employee_rows
    QUALIFY load_date = max(load_date) OVER (PARTITION BY employee_id)
),
staff AS (
    SELECT * FROM latest
    WHERE hire_date <= '2024-12-31' AND (termination_date IS NULL OR termination_date > '2024-12-31')
),
profiles AS (
    SELECT employee_id, gender, ethnicity, date_of_birth, exit_reason,
           CASE WHEN age < 25 THEN '<25' WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44'
                WHEN age < 55 THEN '45-54' WHEN age < 65 THEN '55-64' WHEN age >= 65 THEN '65+'
           END AS age_band,
           ['Voluntary', 'Involuntary', 'Retirement', 'Contract End'][stage] AS attrition_category,
           stage AS attrition_category_sort, attrition_risk_score, base_salary_usd AS base_salary
    FROM (
        SELECT *, 2025 - year(date_of_birth) - (month(date_of_birth) > 2)::INT AS age,
               CASE WHEN exit_reason IN ('Resignation', 'Better Opportunity', 'Relocation', 'Personal Reasons') THEN 1
                    WHEN exit_reason IN ('Performance', 'Redundancy', 'Mutual Agreement') THEN 2
                    WHEN exit_reason = 'Retirement' THEN 3
                    WHEN exit_reason = 'Contract End' THEN 4
               END AS stage
        FROM latest
    )
),
versions AS (
    SELECT employee_id, first_name, last_name, department AS department_id, job_grade AS job_grade_id,
           manager_id, region_name AS location, load_date AS opened_on,
           if(row_number() OVER history = 1, DATE '1900-01-01', load_date) AS effective_start_date,
           lead(load_date, 1, DATE '9999-12-31') OVER history AS effective_end_date,
           lead(load_date) OVER history IS NULL AS is_current
    FROM (
        SELECT *, [coalesce(department, ''), coalesce(job_grade, ''), coalesce(manager_id, ''),
                   coalesce(region_name, '')] AS tracked
        FROM employee_rows
        QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY employee_id ORDER BY load_date)
    )
    WINDOW history AS (PARTITION BY employee_id ORDER BY load_date)
),
bands AS (
    SELECT job_grade, min(base_salary_usd) AS band_min, max(base_salary_usd) AS band_max,
           (band_min + band_max)::DOUBLE / 2 AS band_midpoint,
           try_cast(regexp_extract(replace(job_grade, 'G', ''), '^ *([+-]?\d+) *$', 1) AS INT) AS grade_level
    FROM (
        SELECT * FROM employee_rows WHERE job_grade IS NOT NULL
        QUALIFY load_date = min(load_date) OVER (PARTITION BY job_grade)
    )
    GROUP BY job_grade
),
days AS (SELECT DATE '2015-01-01' + n::INT AS full_date FROM range(5844) numbers(n)),
months AS (SELECT full_date AS month_start, last_day(full_date) AS month_end FROM days WHERE day(full_date) = 1),
two_years_of_snapshots AS (
    SELECT s.*, v.effective_start_date AS version_start, v.location,
           s.employee_id || v.effective_start_date AS version_id
    FROM (
        SELECT employee_id, month_start, month_end AS snapshot_date, department AS department_name,
               job_grade AS grade_name, gender, ethnicity,
               coalesce(termination_date > month_end, true) AS is_active,
               hire_date >= month_start AS is_new_hire,
               coalesce(termination_date BETWEEN month_start AND month_end, false) AS is_termination,
               (month_end - hire_date)::INT AS tenure_days
        FROM latest JOIN months ON hire_date <= month_end
        WHERE year(month_end) IN (2023, 2024) AND department IS NOT NULL AND job_grade IS NOT NULL
    ) s
    ASOF JOIN versions v ON s.employee_id = v.employee_id AND s.snapshot_date >= v.effective_start_date
),
snapshots AS (SELECT * FROM two_years_of_snapshots WHERE year(snapshot_date) = 2024),
payroll_facts AS (
    SELECT p.*, p.department AS department_name, p.job_grade AS grade_name,
           monthly_salary_usd + overtime_pay_usd AS gross, date_trunc('month', pay_date)::DATE AS month_start,
           v.effective_start_date AS version_start, p.employee_id || v.effective_start_date AS version_id,
           v.location
    FROM stg_payroll p
    ASOF JOIN versions v ON p.employee_id = v.employee_id AND p.pay_date >= v.effective_start_date
    WHERE p.department IN (SELECT department FROM employee_rows)
      AND p.job_grade IN (SELECT job_grade FROM employee_rows)
),
dated_payroll_facts AS (SELECT * FROM payroll_facts WHERE year(pay_date) BETWEEN 2015 AND 2030),
attendance_facts AS (
    SELECT a.*, a.department AS department_name, date_trunc('month', attendance_date)::DATE AS month_start,
           v.effective_start_date AS version_start, coalesce(attendance_code = 'A', false) AS is_absent,
           CASE attendance_code WHEN 'L' THEN 'On Leave' END AS leave_type
    FROM stg_attendance a
    ASOF JOIN versions v ON a.employee_id = v.employee_id AND a.attendance_date >= v.effective_start_date
    WHERE a.department IN (SELECT department FROM employee_rows)
),
payments AS (
    SELECT DISTINCT *, monthly_salary_usd + overtime_pay_usd AS gross,
           date_trunc('month', pay_date)::DATE AS month_start
    FROM stg_payroll
    QUALIFY load_date = max(load_date) OVER (PARTITION BY payroll_id)
),
attendance_records AS (
    SELECT DISTINCT * FROM stg_attendance
    QUALIFY load_date = max(load_date) OVER (PARTITION BY attendance_id)
),
-- The fields of each feed in order: a text's greatest length, or another value's type.
csv_layouts(feed, kinds) AS (VALUES
    ('employee', ['20', '50', '50', '100', '150', '30', '20', '50', 'date', 'date', 'date', '100', '20', '20',
                  '50', '10', '100', '50', '50', '20', '20', '12,2', '12,2', '6,4', '12,2', '5,1', 'int', '50', 'date']),
    ('payroll', ['30', '20', '10', 'date', '50', '50', '10', '12,2', '6,2', '12,2', '12,2', '12,2', '20', '20',
                 '50', 'date']),
    ('attendance', ['30', '20', 'date', '20', '20', '10', '50', '5,2', '50', '50', '50', 'date'])
),
csv_split AS (
    SELECT *, [nullif(rtrim(if(raw LIKE '"%', replace(rtrim(raw, ' ')[2:-2], '""', '"'), raw), ' '), '')
               FOR raw IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*" *|[^",]*),', 1)] AS f
    FROM (
        SELECT 'employee' AS feed, * FROM csv_employee_lines
        UNION ALL SELECT 'payroll', * FROM csv_payroll_lines
        UNION ALL SELECT 'attendance', * FROM csv_attendance_lines
    ) JOIN csv_layouts USING (feed)
),
csv_faults AS (
    SELECT feed, line_id,
           bool_or(field IS NOT NULL AND CASE
               WHEN kind = 'date' THEN NOT regexp_full_match(field, '\d{4}-\d\d-\d\d') OR field LIKE '0000%'
                                       OR try_cast(field AS DATE) IS NULL
               WHEN kind = 'int' THEN NOT regexp_full_match(field, '-?\d+') OR try_cast(field AS INT) IS NULL
               WHEN kind LIKE '%,%' THEN NOT regexp_full_match(field, '-?\d+(\.\d+)?') OR CASE kind
                   WHEN '12,2' THEN try_cast(field AS DECIMAL(12, 2))
                   WHEN '6,4' THEN try_cast(field AS DECIMAL(6, 4))
                   WHEN '6,2' THEN try_cast(field AS DECIMAL(6, 2))
                   WHEN '5,2' THEN try_cast(field AS DECIMAL(5, 2))
                   WHEN '5,1' THEN try_cast(field AS DECIMAL(5, 1)) END IS NULL
           END) AS has_bad_value,
           bool_or(length(field) > try_cast(kind AS INT)) AS is_too_long
    FROM (SELECT feed, line_id, unnest(f) AS field, unnest(kinds) AS kind FROM csv_split)
    GROUP BY feed, line_id
),
csv_lines AS (
    SELECT *, CASE WHEN line_no = 1 OR trim(line_text, ' ') = '' THEN 'skipped'
                   WHEN NOT regexp_full_match(line_text || ',', '(("([^"]|"")*" *|[^",]*),)+')
                        OR len(f) != len(kinds) THEN 'bad_shape'
                   WHEN has_bad_value THEN 'bad_value'
                   WHEN is_too_long THEN 'too_long'
                   ELSE 'accepted'
              END AS outcome
    FROM csv_split JOIN csv_faults USING (feed, line_id)
),
accepted AS (SELECT feed, file_name, f FROM csv_lines WHERE outcome = 'accepted'),
delivered AS (
    SELECT f[1] AS employee_id, f[15] AS department, f[16] AS job_grade, f[21] AS manager_id,
           f[18] AS region_name, try_cast(f[10] AS DATE) AS hire_date, try_cast(f[11] AS DATE) AS termination_date,
           try_cast(f[22] AS DECIMAL(12, 2)) AS base_salary_usd, try_cast(f[27] AS INT) AS attrition_risk_score
    FROM (SELECT DISTINCT f FROM accepted WHERE feed = 'employee' AND f[1] IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY f[1]) = 1
),
known AS (FROM delivered UNION ALL BY NAME SELECT employee_id, department, job_grade FROM employee_rows),
latest_after_delivery AS (
    FROM delivered UNION ALL BY NAME SELECT * FROM latest ANTI JOIN delivered USING (employee_id)
),
-- Every payroll and attendance row of the extracts and the accepted lines, with what becomes of it.
events_after_delivery AS (
    SELECT *, CASE WHEN NOT coalesce(employee_id IN (SELECT employee_id FROM known), false) THEN 'lost_employee'
                   WHEN NOT coalesce(event_date >= '1900-01-01', false) THEN 'lost_date'
                   WHEN NOT coalesce(department IN (SELECT department FROM known), false) THEN 'lost_department'
                   WHEN feed = 'payroll' AND NOT coalesce(job_grade IN (SELECT job_grade FROM known), false)
                   THEN 'lost_grade'
                   ELSE 'loaded'
              END AS fate
    FROM (
        SELECT feed, file_name, f[2] AS employee_id, try_cast(f[4] AS DATE) AS event_date, f[5] AS department,
               f[7] AS job_grade, try_cast(f[8] AS DECIMAL(12, 2)) + try_cast(f[10] AS DECIMAL(12, 2)) AS gross,
               NULL::VARCHAR AS code
        FROM accepted WHERE feed = 'payroll'
        UNION ALL
        SELECT feed, file_name, f[2], try_cast(f[3] AS DATE), f[9], NULL, NULL, f[6]
        FROM accepted WHERE feed = 'attendance'
        UNION ALL
        SELECT 'payroll', NULL, employee_id, pay_date, department, job_grade, monthly_salary_usd + overtime_pay_usd, NULL
        FROM stg_payroll
        UNION ALL
        SELECT 'attendance', NULL, employee_id, attendance_date, department, NULL, NULL, attendance_code
        FROM stg_attendance
    )
)
