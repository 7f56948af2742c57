SELECT doctor_id, count(*) AS stays, avg(datediff('day', registration_date, discharge_date)) AS average_stay
FROM acc_visits WHERE registration_date IS NOT NULL AND discharge_date IS NOT NULL
GROUP BY doctor_id
