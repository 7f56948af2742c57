SELECT visit_id, patient_id, doctor_id, specialization_name, registration_date,
       CAST(datediff('day', registration_date, DATE '2025-01-01') AS INTEGER) AS days_admitted
FROM vis_spec WHERE discharge_date IS NULL
