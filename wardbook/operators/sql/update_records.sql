, changes AS (
    SELECT 'doctors' AS table_name, CAST(doctor_id AS VARCHAR) AS record_key, 'salary' AS column_name,
           CAST(d.salary AS VARCHAR) AS old_value,
           CAST(CAST(CASE WHEN 6000 > s.max_salary THEN s.max_salary
                          WHEN 6000 < s.min_salary THEN s.min_salary ELSE 6000 END AS DECIMAL(8, 2)) AS VARCHAR) AS new_value
    FROM acc_doctors d JOIN acc_specializations s USING (specialization_id)
    WHERE d.hire_date >= DATE '2010-01-01'
    UNION ALL
    SELECT 'patients', patient_id, 'phone_number', CAST(phone_number AS VARCHAR), NULL
    FROM acc_patients WHERE phone_number < 200000000
    UNION ALL
    SELECT 'visits', CAST(visit_id AS VARCHAR), 'discharge_date', CAST(discharge_date AS VARCHAR),
           CAST(greatest(registration_date, DATE '2024-06-30') AS VARCHAR)
    FROM acc_visits WHERE year(registration_date) = 2024
)
SELECT * FROM changes WHERE old_value IS DISTINCT FROM new_value
