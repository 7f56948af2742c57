SELECT CAST(year(registration_date) AS INTEGER) AS year, count(*) AS no_of_patients
FROM acc_visits GROUP BY 1
