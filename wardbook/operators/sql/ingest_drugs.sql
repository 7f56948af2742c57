SELECT * FROM acc_drugs
