SELECT doctor_id, first_name, last_name, hire_date FROM acc_doctors
WHERE hire_date > (SELECT hire_date FROM acc_doctors WHERE first_name = 'Odessa' AND last_name = 'Varnholt')
