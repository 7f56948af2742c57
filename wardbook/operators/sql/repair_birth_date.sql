SELECT patient_id, date_of_birth AS date_of_birth_given,
       CASE WHEN date_of_birth IS NOT NULL THEN id_dob END AS date_of_birth,
       (CASE WHEN date_of_birth IS NOT NULL THEN id_dob END) IS DISTINCT FROM date_of_birth AS changed
FROM pat_id
