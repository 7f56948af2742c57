SELECT * FROM acc_specializations
