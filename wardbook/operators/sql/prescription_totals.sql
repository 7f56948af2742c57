SELECT r.prescription_id, p.last_name, d.drug_name,
       CAST(datediff('day', r.start_date, r.end_date) * r.daily_amount AS BIGINT) AS total_amount
FROM acc_prescriptions r
JOIN acc_drugs d USING (drug_id)
JOIN acc_visits v USING (visit_id)
JOIN acc_patients p ON p.patient_id = v.patient_id
WHERE r.start_date IS NOT NULL AND r.end_date IS NOT NULL
