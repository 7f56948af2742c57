SELECT r.prescription_id, v.patient_id, r.drug_id, d.drug_name, r.daily_amount, r.end_date
FROM acc_prescriptions r JOIN acc_visits v USING (visit_id) JOIN acc_drugs d USING (drug_id)
WHERE r.end_date >= DATE '2025-01-01' AND (r.start_date IS NULL OR r.start_date <= DATE '2025-01-01')
