, per_doctor AS (SELECT doctor_id, count(*) AS visits_number FROM acc_visits GROUP BY doctor_id)
SELECT p.doctor_id, d.last_name, ds.specialization_name, p.visits_number
FROM per_doctor p JOIN acc_doctors d USING (doctor_id) JOIN doc_spec ds USING (doctor_id)
WHERE p.visits_number < (SELECT avg(visits_number) FROM per_doctor)
