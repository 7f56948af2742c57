, doctor_faults AS (
    SELECT d.*, (first_name IS NULL OR last_name IS NULL OR gender IS NULL OR date_of_birth IS NULL OR hire_date IS NULL
                 OR specialization_id IS NULL OR coalesce(length(first_name), 0) > 20 OR coalesce(length(last_name), 0) > 20
                 OR coalesce(phone_number NOT BETWEEN 111111111 AND 999999999, false)) AS other_fault
    FROM doc_cur d
), states AS (
    SELECT 'doctors' AS table_name, CAST(doctor_id AS VARCHAR) AS record_key, received_at,
           doctor_id IN (SELECT doctor_id FROM acc_doctors) AS accepted, other_fault
    FROM doctor_faults
    UNION ALL
    SELECT 'patients', patient_id, received_at, patient_id IN (SELECT patient_id FROM acc_patients), true FROM pat_cur
    UNION ALL
    SELECT 'visits', CAST(visit_id AS VARCHAR), received_at, visit_id IN (SELECT visit_id FROM acc_visits),
           doctor_id IS NULL OR patient_id IS NULL
    FROM vis_cur
    UNION ALL
    SELECT 'prescriptions', CAST(prescription_id AS VARCHAR), received_at,
           prescription_id IN (SELECT prescription_id FROM acc_prescriptions),
           drug_id IS NULL OR visit_id IS NULL OR coalesce(abs(daily_amount) > 99, false)
    FROM rx_cur
)
SELECT table_name, record_key, received_at,
       CASE WHEN accepted THEN 'accepted' WHEN other_fault THEN 'rejected' ELSE 'waiting' END AS status
FROM states
