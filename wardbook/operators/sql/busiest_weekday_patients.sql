, by_day AS (SELECT dayofweek(registration_date) AS wd, count(*) AS n FROM acc_visits GROUP BY 1)
SELECT v.visit_id, p.patient_id, p.first_name, p.last_name, p.gender
FROM acc_visits v JOIN acc_patients p USING (patient_id)
WHERE dayofweek(v.registration_date) = (SELECT wd FROM by_day WHERE n = (SELECT max(n) FROM by_day))
