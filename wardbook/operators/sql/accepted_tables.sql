-- Accepted ward tables from the raw feeds, as DuckDB CTEs.  Raw feeds are
-- views named after their tables; accepted tables are acc_<table>.
WITH
spec_cur AS (
    SELECT NULLIF(specialization_id, '') AS specialization_id,
           NULLIF(specialization_name, '') AS specialization_name,
           min_salary, max_salary
    FROM specializations
),
acc_specializations AS (
    SELECT * FROM spec_cur
    WHERE specialization_id IS NOT NULL AND specialization_name IS NOT NULL
      AND length(specialization_id) <= 10 AND length(specialization_name) <= 15
),
drug_cur AS (
    SELECT drug_id, NULLIF(drug_name, '') AS drug_name,
           NULLIF(drug_description, '') AS drug_description,
           NULLIF(dosage_method, '') AS dosage_method
    FROM drugs
),
acc_drugs AS (
    SELECT * FROM drug_cur
    WHERE drug_id IS NOT NULL AND drug_name IS NOT NULL AND length(drug_name) <= 20
      AND coalesce(length(drug_description), 0) <= 200
      AND coalesce(length(dosage_method), 0) <= 50
),
doc_cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT doctor_id, NULLIF(specialization_id, '') AS specialization_id,
               NULLIF(first_name, '') AS first_name, NULLIF(last_name, '') AS last_name,
               NULLIF(gender, '') AS gender, date_of_birth, phone_number, hire_date, salary,
               received_at,
               row_number() OVER (PARTITION BY doctor_id ORDER BY received_at DESC) AS rn
        FROM doctors WHERE doctor_id IS NOT NULL
    ) WHERE rn = 1
),
acc_doctors AS (
    SELECT d.doctor_id, d.specialization_id, d.first_name, d.last_name, d.gender,
           d.date_of_birth, d.phone_number, d.hire_date,
           CASE WHEN d.salary > s.max_salary THEN s.max_salary
                WHEN d.salary < s.min_salary THEN s.min_salary
                ELSE d.salary END AS salary,
           d.salary AS salary_given
    FROM doc_cur d JOIN acc_specializations s ON s.specialization_id = d.specialization_id
    WHERE d.first_name IS NOT NULL AND d.last_name IS NOT NULL AND d.gender IS NOT NULL
      AND d.date_of_birth IS NOT NULL AND d.hire_date IS NOT NULL
      AND length(d.first_name) <= 20 AND length(d.last_name) <= 20
      AND (d.phone_number IS NULL OR d.phone_number BETWEEN 111111111 AND 999999999)
),
pat_norm AS (
    SELECT CASE WHEN regexp_full_match(patient_id, '[0-9]{10}') THEN '0' || patient_id
                ELSE NULLIF(patient_id, '') END AS patient_id,
           NULLIF(first_name, '') AS first_name, NULLIF(last_name, '') AS last_name,
           NULLIF(gender, '') AS gender, date_of_birth, phone_number, received_at
    FROM patients
),
pat_cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY received_at DESC) AS rn
        FROM pat_norm WHERE patient_id IS NOT NULL
    ) WHERE rn = 1
),
pat_id AS (
    SELECT *,
        CASE WHEN regexp_full_match(substr(patient_id, 10, 1), '[0-9]')
             THEN CASE WHEN CAST(substr(patient_id, 10, 1) AS INTEGER) % 2 = 0 THEN 'F' ELSE 'M' END
        END AS id_gender,
        CASE WHEN regexp_full_match(substr(patient_id, 1, 6), '[0-9]{6}')
             THEN try_strptime(printf('%04d-%02d-%02d',
                    [1900, 2000, 2100, 2200, 1800][CAST(substr(patient_id, 3, 2) AS INTEGER) // 20 + 1]
                        + CAST(substr(patient_id, 1, 2) AS INTEGER),
                    CAST(substr(patient_id, 3, 2) AS INTEGER) % 20,
                    CAST(substr(patient_id, 5, 2) AS INTEGER)), '%Y-%m-%d')::DATE
        END AS id_dob
    FROM pat_cur
),
acc_patients_full AS (
    SELECT patient_id, first_name, last_name, id_gender AS gender, id_dob AS date_of_birth,
           phone_number, gender AS gender_given, date_of_birth AS date_of_birth_given
    FROM pat_id
    WHERE length(patient_id) = 11 AND id_gender IS NOT NULL AND id_dob IS NOT NULL
      AND first_name IS NOT NULL AND last_name IS NOT NULL
      AND gender IS NOT NULL AND date_of_birth IS NOT NULL
      AND length(first_name) <= 20 AND length(last_name) <= 20
      AND (phone_number IS NULL OR phone_number BETWEEN 111111111 AND 999999999)
),
acc_patients AS (
    SELECT patient_id, first_name, last_name, gender, date_of_birth, phone_number
    FROM acc_patients_full
),
vis_norm AS (
    SELECT visit_id, doctor_id,
           CASE WHEN regexp_full_match(patient_id, '[0-9]{10}') THEN '0' || patient_id
                ELSE NULLIF(patient_id, '') END AS patient_id,
           registration_date, discharge_date, received_at
    FROM visits
),
vis_cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY received_at DESC) AS rn
        FROM vis_norm WHERE visit_id IS NOT NULL
    ) WHERE rn = 1
),
acc_visits_full AS (
    SELECT v.visit_id, v.doctor_id, v.patient_id,
           coalesce(v.registration_date, DATE '2025-01-01') AS registration_date,
           CASE WHEN v.registration_date IS NOT NULL AND v.discharge_date < v.registration_date
                THEN v.registration_date ELSE v.discharge_date END AS discharge_date,
           v.registration_date IS NULL AS registration_defaulted,
           coalesce(v.registration_date IS NOT NULL AND v.discharge_date < v.registration_date, false)
               AS discharge_moved
    FROM vis_cur v
    WHERE v.doctor_id IN (SELECT doctor_id FROM acc_doctors)
      AND v.patient_id IN (SELECT patient_id FROM acc_patients)
),
acc_visits AS (
    SELECT visit_id, doctor_id, patient_id, registration_date, discharge_date FROM acc_visits_full
),
rx_cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY prescription_id ORDER BY received_at DESC) AS rn
        FROM prescriptions WHERE prescription_id IS NOT NULL
    ) WHERE rn = 1
),
acc_prescriptions AS (
    SELECT prescription_id, drug_id, visit_id, start_date, end_date, daily_amount
    FROM rx_cur
    WHERE drug_id IN (SELECT drug_id FROM acc_drugs)
      AND visit_id IN (SELECT visit_id FROM acc_visits)
      AND (daily_amount IS NULL OR abs(daily_amount) <= 99)
),
doc_spec AS (
    SELECT d.doctor_id, d.specialization_id, s.specialization_name
    FROM acc_doctors d JOIN acc_specializations s USING (specialization_id)
),
vis_spec AS (
    SELECT v.*, ds.specialization_name FROM acc_visits v JOIN doc_spec ds USING (doctor_id)
),
pat_age AS (
    SELECT patient_id, datediff('day', date_of_birth, DATE '2025-01-01') / 365.242199 AS age
    FROM acc_patients
)
