SELECT visit_id, doctor_id, patient_id, registration_date,
       CASE WHEN discharge_date IS NULL AND registration_date < DATE '2024-01-01' THEN DATE '2024-01-01'
            ELSE discharge_date END AS discharge_date
FROM acc_visits
