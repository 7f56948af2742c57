SELECT patient_id, count(*) AS totalnumber
FROM acc_visits WHERE year(registration_date) = 2019
GROUP BY patient_id
