, w AS (
    SELECT 'specializations' AS table_name, specialization_id AS record_key, 'specialization_id' AS column_name, length(specialization_id) AS size FROM spec_cur WHERE length(specialization_id) > 10
    UNION ALL SELECT 'specializations', specialization_id, 'specialization_name', length(specialization_name) FROM spec_cur WHERE length(specialization_name) > 15
    UNION ALL SELECT 'drugs', CAST(drug_id AS VARCHAR), 'drug_name', length(drug_name) FROM drug_cur WHERE length(drug_name) > 20
    UNION ALL SELECT 'drugs', CAST(drug_id AS VARCHAR), 'drug_description', length(drug_description) FROM drug_cur WHERE length(drug_description) > 200
    UNION ALL SELECT 'drugs', CAST(drug_id AS VARCHAR), 'dosage_method', length(dosage_method) FROM drug_cur WHERE length(dosage_method) > 50
    UNION ALL SELECT 'doctors', CAST(doctor_id AS VARCHAR), 'first_name', length(first_name) FROM doc_cur WHERE length(first_name) > 20
    UNION ALL SELECT 'doctors', CAST(doctor_id AS VARCHAR), 'last_name', length(last_name) FROM doc_cur WHERE length(last_name) > 20
    UNION ALL SELECT 'doctors', CAST(doctor_id AS VARCHAR), 'gender', length(gender) FROM doc_cur WHERE length(gender) > 1
    UNION ALL SELECT 'patients', patient_id, 'patient_id', length(patient_id) FROM pat_cur WHERE length(patient_id) > 11
    UNION ALL SELECT 'patients', patient_id, 'first_name', length(first_name) FROM pat_cur WHERE length(first_name) > 20
    UNION ALL SELECT 'patients', patient_id, 'last_name', length(last_name) FROM pat_cur WHERE length(last_name) > 20
    UNION ALL SELECT 'patients', patient_id, 'gender', length(gender) FROM pat_cur WHERE length(gender) > 1
    UNION ALL SELECT 'visits', CAST(visit_id AS VARCHAR), 'patient_id', length(patient_id) FROM vis_cur WHERE length(patient_id) > 11
    UNION ALL SELECT 'prescriptions', CAST(prescription_id AS VARCHAR), 'daily_amount', abs(daily_amount) FROM rx_cur WHERE abs(daily_amount) > 99
)
SELECT table_name, record_key, column_name, CAST(size AS BIGINT) AS size FROM w
