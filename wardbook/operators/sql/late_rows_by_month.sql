SELECT 'visits' AS table_name, CAST(date_trunc('month', registration_date) AS DATE) AS month, count(*) AS rows,
       count(*) FILTER (WHERE received_at > CAST(registration_date AS TIMESTAMP) + INTERVAL 30 DAY) AS late_rows
FROM visits WHERE registration_date IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'prescriptions', CAST(date_trunc('month', start_date) AS DATE), count(*),
       count(*) FILTER (WHERE received_at > CAST(start_date AS TIMESTAMP) + INTERVAL 30 DAY)
FROM prescriptions WHERE start_date IS NOT NULL GROUP BY 2
