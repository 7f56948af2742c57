, valid AS (
    SELECT specialization_id, any_value(pct) AS pct FROM raise_requests
    GROUP BY specialization_id HAVING count(*) = 1 AND any_value(pct) IS NOT NULL
), raised AS (
    SELECT d.doctor_id, d.salary AS salary_before,
           CASE WHEN v.pct IS NULL THEN d.salary
                WHEN round(d.salary * (100 + v.pct) * 0.01, 2) > s.max_salary THEN s.max_salary
                WHEN round(d.salary * (100 + v.pct) * 0.01, 2) < s.min_salary THEN s.min_salary
                ELSE CAST(round(d.salary * (100 + v.pct) * 0.01, 2) AS DECIMAL(8, 2)) END AS salary_after
    FROM acc_doctors d LEFT JOIN valid v USING (specialization_id)
    JOIN acc_specializations s USING (specialization_id)
)
SELECT doctor_id, salary_before, CAST(salary_after AS DECIMAL(8, 2)) AS salary_after
FROM raised WHERE salary_before IS DISTINCT FROM salary_after
