, nn AS (
    SELECT 'specializations' AS t, 'specialization_id' AS c FROM spec_cur WHERE specialization_id IS NULL
    UNION ALL SELECT 'specializations', 'specialization_name' FROM spec_cur WHERE specialization_name IS NULL
    UNION ALL SELECT 'drugs', 'drug_name' FROM drug_cur WHERE drug_name IS NULL
    UNION ALL SELECT 'doctors', 'specialization_id' FROM doc_cur WHERE specialization_id IS NULL
    UNION ALL SELECT 'doctors', 'first_name' FROM doc_cur WHERE first_name IS NULL
    UNION ALL SELECT 'doctors', 'last_name' FROM doc_cur WHERE last_name IS NULL
    UNION ALL SELECT 'doctors', 'gender' FROM doc_cur WHERE gender IS NULL
    UNION ALL SELECT 'doctors', 'date_of_birth' FROM doc_cur WHERE date_of_birth IS NULL
    UNION ALL SELECT 'doctors', 'hire_date' FROM doc_cur WHERE hire_date IS NULL
    UNION ALL SELECT 'patients', 'first_name' FROM pat_cur WHERE first_name IS NULL
    UNION ALL SELECT 'patients', 'last_name' FROM pat_cur WHERE last_name IS NULL
    UNION ALL SELECT 'patients', 'gender' FROM pat_cur WHERE gender IS NULL
    UNION ALL SELECT 'patients', 'date_of_birth' FROM pat_cur WHERE date_of_birth IS NULL
    UNION ALL SELECT 'visits', 'doctor_id' FROM vis_cur WHERE doctor_id IS NULL
    UNION ALL SELECT 'visits', 'patient_id' FROM vis_cur WHERE patient_id IS NULL
    UNION ALL SELECT 'prescriptions', 'drug_id' FROM rx_cur WHERE drug_id IS NULL
    UNION ALL SELECT 'prescriptions', 'visit_id' FROM rx_cur WHERE visit_id IS NULL
), fk AS (
    SELECT 'doctors' AS t, 'specialization_id' AS c FROM doc_cur WHERE specialization_id IS NOT NULL AND specialization_id NOT IN (SELECT specialization_id FROM spec_cur WHERE specialization_id IS NOT NULL)
    UNION ALL SELECT 'visits', 'doctor_id' FROM vis_cur WHERE doctor_id IS NOT NULL AND doctor_id NOT IN (SELECT doctor_id FROM doc_cur)
    UNION ALL SELECT 'visits', 'patient_id' FROM vis_cur WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM pat_cur)
    UNION ALL SELECT 'prescriptions', 'drug_id' FROM rx_cur WHERE drug_id IS NOT NULL AND drug_id NOT IN (SELECT drug_id FROM drug_cur)
    UNION ALL SELECT 'prescriptions', 'visit_id' FROM rx_cur WHERE visit_id IS NOT NULL AND visit_id NOT IN (SELECT visit_id FROM vis_cur)
), ph AS (
    SELECT 'doctors' AS t, 'phone_number' AS c FROM doc_cur WHERE phone_number < 111111111 OR phone_number > 999999999
    UNION ALL SELECT 'patients', 'phone_number' FROM pat_cur WHERE phone_number < 111111111 OR phone_number > 999999999
), w AS (
    SELECT 'specializations' AS t, 'specialization_id' AS c FROM spec_cur WHERE length(specialization_id) > 10
    UNION ALL SELECT 'specializations', 'specialization_name' FROM spec_cur WHERE length(specialization_name) > 15
    UNION ALL SELECT 'drugs', 'drug_name' FROM drug_cur WHERE length(drug_name) > 20
    UNION ALL SELECT 'drugs', 'drug_description' FROM drug_cur WHERE length(drug_description) > 200
    UNION ALL SELECT 'drugs', 'dosage_method' FROM drug_cur WHERE length(dosage_method) > 50
    UNION ALL SELECT 'doctors', 'first_name' FROM doc_cur WHERE length(first_name) > 20
    UNION ALL SELECT 'doctors', 'last_name' FROM doc_cur WHERE length(last_name) > 20
    UNION ALL SELECT 'doctors', 'gender' FROM doc_cur WHERE length(gender) > 1
    UNION ALL SELECT 'patients', 'patient_id' FROM pat_cur WHERE length(patient_id) > 11
    UNION ALL SELECT 'patients', 'first_name' FROM pat_cur WHERE length(first_name) > 20
    UNION ALL SELECT 'patients', 'last_name' FROM pat_cur WHERE length(last_name) > 20
    UNION ALL SELECT 'patients', 'gender' FROM pat_cur WHERE length(gender) > 1
    UNION ALL SELECT 'visits', 'patient_id' FROM vis_cur WHERE length(patient_id) > 11
    UNION ALL SELECT 'prescriptions', 'daily_amount' FROM rx_cur WHERE abs(daily_amount) > 99
), allv AS (
    SELECT t, 'not_null' AS rule, c FROM nn UNION ALL SELECT t, 'foreign_key', c FROM fk
    UNION ALL SELECT t, 'phone_range', c FROM ph UNION ALL SELECT t, 'width', c FROM w
)
SELECT t AS table_name, rule, c AS column_name, count(*) AS violations FROM allv GROUP BY 1, 2, 3
