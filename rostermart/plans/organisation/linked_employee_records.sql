WITH RECURSIVE clues AS (
    SELECT employee_id, kind,
           translate(trim(clue, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain
    FROM (
        SELECT employee_id, unnest(['email', 'phone', date_of_birth::VARCHAR]) AS kind,
               unnest([email, phone, full_name]) AS clue
        FROM latest
    )
    WHERE kind IS NOT NULL AND plain != ''
    QUALIFY count(*) OVER (PARTITION BY kind, plain) <= 20
),
links AS (SELECT a.employee_id AS one, b.employee_id AS other FROM clues a JOIN clues b USING (kind, plain)),
connected AS (
    SELECT employee_id, employee_id AS reached FROM latest
    UNION
    SELECT employee_id, other FROM connected JOIN links ON reached = one
)
SELECT employee_id, min(reached) AS person_id, count(*) AS group_size FROM connected GROUP BY ALL
