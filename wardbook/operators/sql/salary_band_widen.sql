, valid AS (
    SELECT specialization_id, any_value(pct) AS pct FROM raise_requests
    GROUP BY specialization_id HAVING count(*) = 1 AND any_value(pct) IS NOT NULL
), tops AS (
    SELECT d.specialization_id, max(round(d.salary * (100 + v.pct) * 0.01, 2)) AS top
    FROM acc_doctors d JOIN valid v USING (specialization_id) GROUP BY d.specialization_id
)
SELECT s.specialization_id, s.specialization_name, s.min_salary,
       CAST(CASE WHEN t.top > s.max_salary THEN t.top ELSE s.max_salary END AS DECIMAL(8, 2)) AS max_salary
FROM acc_specializations s LEFT JOIN tops t USING (specialization_id)
