, nn AS (
    SELECT 'specializations' AS table_name, specialization_id AS record_key, 'specialization_id' AS column_name FROM spec_cur WHERE specialization_id IS NULL
    UNION ALL SELECT 'specializations', specialization_id, 'specialization_name' FROM spec_cur WHERE specialization_name IS NULL
    UNION ALL SELECT 'drugs', CAST(drug_id AS VARCHAR), 'drug_id' FROM drug_cur WHERE drug_id IS NULL
    UNION ALL SELECT 'drugs', CAST(drug_id AS VARCHAR), 'drug_name' FROM drug_cur WHERE drug_name IS NULL
    UNION ALL SELECT 'doctors', CAST(doctor_id AS VARCHAR), 'specialization_id' FROM doc_cur WHERE specialization_id IS NULL
    UNION ALL SELECT 'doctors', CAST(doctor_id AS VARCHAR), 'first_name' FROM doc_cur WHERE first_name IS NULL
    UNION ALL SELECT 'doctors', CAST(doctor_id AS VARCHAR), 'last_name' FROM doc_cur WHERE last_name IS NULL
    UNION ALL SELECT 'doctors', CAST(doctor_id AS VARCHAR), 'gender' FROM doc_cur WHERE gender IS NULL
    UNION ALL SELECT 'doctors', CAST(doctor_id AS VARCHAR), 'date_of_birth' FROM doc_cur WHERE date_of_birth IS NULL
    UNION ALL SELECT 'doctors', CAST(doctor_id AS VARCHAR), 'hire_date' FROM doc_cur WHERE hire_date IS NULL
    UNION ALL SELECT 'patients', patient_id, 'first_name' FROM pat_cur WHERE first_name IS NULL
    UNION ALL SELECT 'patients', patient_id, 'last_name' FROM pat_cur WHERE last_name IS NULL
    UNION ALL SELECT 'patients', patient_id, 'gender' FROM pat_cur WHERE gender IS NULL
    UNION ALL SELECT 'patients', patient_id, 'date_of_birth' FROM pat_cur WHERE date_of_birth IS NULL
    UNION ALL SELECT 'visits', CAST(visit_id AS VARCHAR), 'doctor_id' FROM vis_cur WHERE doctor_id IS NULL
    UNION ALL SELECT 'visits', CAST(visit_id AS VARCHAR), 'patient_id' FROM vis_cur WHERE patient_id IS NULL
    UNION ALL SELECT 'prescriptions', CAST(prescription_id AS VARCHAR), 'drug_id' FROM rx_cur WHERE drug_id IS NULL
    UNION ALL SELECT 'prescriptions', CAST(prescription_id AS VARCHAR), 'visit_id' FROM rx_cur WHERE visit_id IS NULL
)
SELECT * FROM nn
