, versions AS (
    SELECT DISTINCT doctor_id, received_at, NULLIF(specialization_id, '') AS specialization_id, salary
    FROM doctor_archive
), banded AS (
    SELECT v.*, s.min_salary, s.max_salary, s.specialization_id IS NOT NULL AS known,
           CASE WHEN s.specialization_id IS NULL THEN NULL
                WHEN v.salary > s.max_salary THEN s.max_salary
                WHEN v.salary < s.min_salary THEN s.min_salary
                ELSE v.salary END AS kept
    FROM versions v LEFT JOIN acc_specializations s USING (specialization_id)
)
SELECT doctor_id, received_at,
       lead(received_at) OVER (PARTITION BY doctor_id ORDER BY received_at) AS valid_until,
       specialization_id, salary AS salary_given, min_salary, max_salary, kept AS salary,
       CASE WHEN known THEN kept IS DISTINCT FROM salary END AS clamped
FROM banded
