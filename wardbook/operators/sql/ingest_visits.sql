SELECT * FROM acc_visits
