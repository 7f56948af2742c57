SELECT 'doctors' AS table_name, CAST(doctor_id AS VARCHAR) AS record_key, phone_number
FROM doc_cur WHERE phone_number < 111111111 OR phone_number > 999999999
UNION ALL
SELECT 'patients', patient_id, phone_number
FROM pat_cur WHERE phone_number < 111111111 OR phone_number > 999999999
