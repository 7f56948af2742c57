SELECT * EXCLUDE (salary_given) FROM acc_doctors
