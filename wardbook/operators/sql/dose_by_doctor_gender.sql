SELECT doc.gender, avg(r.daily_amount) AS average_amount
FROM acc_prescriptions r
JOIN acc_drugs d USING (drug_id)
JOIN acc_visits v USING (visit_id)
JOIN acc_doctors doc ON doc.doctor_id = v.doctor_id
WHERE d.drug_name = 'Celvoxin'
GROUP BY doc.gender
