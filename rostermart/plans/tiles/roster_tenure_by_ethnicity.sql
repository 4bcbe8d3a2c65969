SELECT 2024 AS year, ethnicity, avg(tenure_days) AS avg_tenure_days FROM snapshots GROUP BY ethnicity
