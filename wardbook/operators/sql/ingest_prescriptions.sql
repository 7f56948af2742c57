SELECT * FROM acc_prescriptions
