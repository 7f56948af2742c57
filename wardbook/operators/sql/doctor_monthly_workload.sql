SELECT doctor_id, CAST(date_trunc('month', registration_date) AS DATE) AS month, count(*) AS visits_number
FROM acc_visits GROUP BY 1, 2
