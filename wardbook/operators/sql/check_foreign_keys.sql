, fk AS (
    SELECT 'doctors' AS table_name, CAST(doctor_id AS VARCHAR) AS record_key, 'specialization_id' AS column_name, specialization_id AS missing_value
    FROM doc_cur WHERE specialization_id IS NOT NULL AND specialization_id NOT IN (SELECT specialization_id FROM spec_cur WHERE specialization_id IS NOT NULL)
    UNION ALL SELECT 'visits', CAST(visit_id AS VARCHAR), 'doctor_id', CAST(doctor_id AS VARCHAR)
    FROM vis_cur WHERE doctor_id IS NOT NULL AND doctor_id NOT IN (SELECT doctor_id FROM doc_cur)
    UNION ALL SELECT 'visits', CAST(visit_id AS VARCHAR), 'patient_id', patient_id
    FROM vis_cur WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM pat_cur)
    UNION ALL SELECT 'prescriptions', CAST(prescription_id AS VARCHAR), 'drug_id', CAST(drug_id AS VARCHAR)
    FROM rx_cur WHERE drug_id IS NOT NULL AND drug_id NOT IN (SELECT drug_id FROM drug_cur WHERE drug_id IS NOT NULL)
    UNION ALL SELECT 'prescriptions', CAST(prescription_id AS VARCHAR), 'visit_id', CAST(visit_id AS VARCHAR)
    FROM rx_cur WHERE visit_id IS NOT NULL AND visit_id NOT IN (SELECT visit_id FROM vis_cur)
)
SELECT * FROM fk
