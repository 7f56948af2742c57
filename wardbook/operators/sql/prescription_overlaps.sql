, courses AS (
    SELECT p.prescription_id, v.patient_id, d.drug_name, p.start_date, p.end_date
    FROM acc_prescriptions p JOIN acc_visits v USING (visit_id) JOIN acc_drugs d USING (drug_id)
    WHERE p.end_date > p.start_date
)
SELECT a.patient_id, a.drug_name, a.prescription_id, b.prescription_id AS other_prescription_id,
       greatest(a.start_date, b.start_date) AS overlap_start, least(a.end_date, b.end_date) AS overlap_end,
       CAST(least(a.end_date, b.end_date) - greatest(a.start_date, b.start_date) AS INTEGER) AS overlap_days
FROM courses a JOIN courses b
  ON a.patient_id = b.patient_id AND a.drug_name = b.drug_name AND a.prescription_id < b.prescription_id
 AND a.start_date < b.end_date AND b.start_date < a.end_date
