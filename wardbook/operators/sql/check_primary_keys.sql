, pk AS (
    SELECT 'specializations' AS table_name, specialization_id AS record_key, count(*) AS rows,
           count(DISTINCT (specialization_id, specialization_name, min_salary, max_salary)) AS versions
    FROM specializations WHERE specialization_id IS NOT NULL GROUP BY 2
    UNION ALL SELECT 'drugs', CAST(drug_id AS VARCHAR), count(*),
           count(DISTINCT (drug_id, drug_name, drug_description, dosage_method))
    FROM drugs WHERE drug_id IS NOT NULL GROUP BY 2
    UNION ALL SELECT 'doctors', CAST(doctor_id AS VARCHAR), count(*),
           count(DISTINCT (doctor_id, specialization_id, first_name, last_name, gender, date_of_birth, phone_number, hire_date, salary, received_at))
    FROM doctors WHERE doctor_id IS NOT NULL GROUP BY 2
    UNION ALL SELECT 'patients', pid, count(*),
           count(DISTINCT (pid, first_name, last_name, gender, date_of_birth, phone_number, received_at))
    FROM (SELECT *, CASE WHEN regexp_full_match(patient_id, '[0-9]{10}') THEN '0' || patient_id ELSE patient_id END AS pid
          FROM patients) WHERE pid IS NOT NULL GROUP BY 2
    UNION ALL SELECT 'visits', CAST(visit_id AS VARCHAR), count(*),
           count(DISTINCT (visit_id, doctor_id, patient_id, registration_date, discharge_date, received_at))
    FROM visits WHERE visit_id IS NOT NULL GROUP BY 2
    UNION ALL SELECT 'prescriptions', CAST(prescription_id AS VARCHAR), count(*),
           count(DISTINCT (prescription_id, drug_id, visit_id, start_date, end_date, daily_amount, received_at))
    FROM prescriptions WHERE prescription_id IS NOT NULL GROUP BY 2
)
SELECT table_name, record_key, rows, versions FROM pk WHERE rows >= 2
