SELECT feed, file_name, count(*) AS total_lines, count(*) FILTER (outcome = 'skipped') AS skipped,
       count(*) FILTER (outcome = 'bad_shape') AS bad_shape, count(*) FILTER (outcome = 'bad_value') AS bad_value,
       count(*) FILTER (outcome = 'too_long') AS too_long, count(*) FILTER (outcome = 'accepted') AS accepted
FROM csv_lines
GROUP BY feed, file_name
