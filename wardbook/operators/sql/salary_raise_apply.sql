, valid AS (
    SELECT specialization_id, any_value(pct) AS pct FROM raise_requests
    GROUP BY specialization_id HAVING count(*) = 1 AND any_value(pct) IS NOT NULL
), raised AS (
    SELECT d.*, v.pct, s.min_salary, s.max_salary,
           CAST(round(d.salary * (100 + v.pct) * 0.01, 2) AS DECIMAL(8, 2)) AS new_salary
    FROM acc_doctors d LEFT JOIN valid v USING (specialization_id)
    JOIN acc_specializations s USING (specialization_id)
)
SELECT doctor_id, specialization_id, first_name, last_name, gender, date_of_birth, phone_number, hire_date,
       CASE WHEN pct IS NULL THEN salary
            WHEN new_salary > max_salary THEN max_salary
            WHEN new_salary < min_salary THEN min_salary
            ELSE new_salary END AS salary
FROM raised
