SELECT 'patients' AS table_name, patient_id AS record_key, 'gender_set' AS code,
       printf('gender set to %s from the id (was %s)', gender, gender_given) AS message
FROM acc_patients_full WHERE gender IS DISTINCT FROM gender_given
UNION ALL
SELECT 'patients', patient_id, 'birth_date_set',
       printf('birth date set to %s from the id (was %s)', CAST(date_of_birth AS VARCHAR), CAST(date_of_birth_given AS VARCHAR))
FROM acc_patients_full WHERE date_of_birth IS DISTINCT FROM date_of_birth_given
UNION ALL
SELECT 'visits', CAST(v.visit_id AS VARCHAR), 'registration_defaulted',
       printf('missing registration date set to %s', CAST(v.registration_date AS VARCHAR))
FROM acc_visits_full v WHERE v.registration_defaulted
UNION ALL
SELECT 'visits', CAST(v.visit_id AS VARCHAR), 'discharge_moved',
       printf('discharge date %s preceded registration; set to %s',
              CAST(c.discharge_date AS VARCHAR), CAST(v.discharge_date AS VARCHAR))
FROM acc_visits_full v JOIN vis_cur c USING (visit_id) WHERE v.discharge_moved
UNION ALL
SELECT 'doctors', CAST(doctor_id AS VARCHAR), 'salary_clamped',
       printf('salary clamped from %s to %s', CAST(salary_given AS VARCHAR), CAST(salary AS VARCHAR))
FROM acc_doctors WHERE salary IS DISTINCT FROM salary_given
