, versions AS (
    SELECT DISTINCT a.doctor_id, a.received_at, NULLIF(a.specialization_id, '') AS specialization_id, s.specialization_name,
           CASE WHEN s.specialization_id IS NULL THEN NULL
                WHEN a.salary > s.max_salary THEN s.max_salary
                WHEN a.salary < s.min_salary THEN s.min_salary
                ELSE a.salary END AS salary
    FROM doctor_archive a LEFT JOIN acc_specializations s ON s.specialization_id = NULLIF(a.specialization_id, '')
), ranked AS (
    SELECT v.visit_id, v.doctor_id, v.registration_date, a.received_at, a.specialization_id, a.specialization_name, a.salary,
           row_number() OVER (PARTITION BY v.visit_id ORDER BY a.received_at DESC NULLS LAST) AS place
    FROM acc_visits v LEFT JOIN versions a ON a.doctor_id = v.doctor_id AND CAST(a.received_at AS DATE) <= v.registration_date
)
SELECT visit_id, doctor_id, registration_date, received_at AS version_received_at, specialization_id, specialization_name, salary
FROM ranked WHERE place = 1
