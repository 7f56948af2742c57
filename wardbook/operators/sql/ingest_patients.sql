SELECT * FROM acc_patients
