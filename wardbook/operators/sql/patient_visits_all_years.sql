SELECT patient_id, CAST(year(registration_date) AS INTEGER) AS year, count(*) AS totalnumber
FROM acc_visits GROUP BY 1, 2
