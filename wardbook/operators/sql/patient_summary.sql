, req AS (
    SELECT request_id,
           CASE WHEN regexp_full_match(patient_id, '[0-9]{10}') THEN '0' || patient_id ELSE patient_id END AS patient_id
    FROM history_requests
), with_lines AS (
    SELECT DISTINCT v.patient_id FROM acc_visits v JOIN acc_prescriptions r USING (visit_id)
)
SELECT q.request_id, q.patient_id, p.first_name, p.last_name, p.date_of_birth,
       CASE WHEN p.patient_id IS NULL THEN NULL WHEN p.gender = 'F' THEN 'Female' ELSE 'Male' END AS gender_text,
       p.phone_number,
       CASE WHEN p.patient_id IS NULL THEN 'unknown_patient'
            WHEN q.patient_id NOT IN (SELECT patient_id FROM with_lines) THEN 'no_history'
            ELSE 'ok' END AS status
FROM req q LEFT JOIN acc_patients p USING (patient_id)
