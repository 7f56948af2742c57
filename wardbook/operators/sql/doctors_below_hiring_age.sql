SELECT doctor_id, first_name, last_name,
       round(datediff('day', date_of_birth, DATE '2025-01-01') / 365.242199, 1) AS age, salary
FROM acc_doctors
WHERE round(datediff('day', date_of_birth, DATE '2025-01-01') / 365.242199, 1)
    < (SELECT round(avg(datediff('day', date_of_birth, hire_date) / 365.242199), 0) FROM acc_doctors)
