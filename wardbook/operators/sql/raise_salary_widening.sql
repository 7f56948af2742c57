, once AS (
    SELECT specialization_id, max(pct) AS pct FROM raise_requests
    GROUP BY specialization_id HAVING count(*) = 1 AND max(pct) IS NOT NULL
), raised AS (
    SELECT d.doctor_id, specialization_id, round(d.salary * (100 + o.pct) * 0.01, 2) AS salary
    FROM acc_doctors d JOIN once o USING (specialization_id)
), tops AS (
    SELECT specialization_id, max(salary) AS top FROM raised
    GROUP BY specialization_id HAVING coalesce(max(abs(salary)), 0) <= 999999.99
), bands AS (
    SELECT specialization_id, min_salary, t.specialization_id IS NOT NULL AS applied,
           CASE WHEN t.top > max_salary THEN t.top ELSE max_salary END AS max_salary
    FROM acc_specializations s LEFT JOIN tops t USING (specialization_id)
)
SELECT d.doctor_id, specialization_id,
       CASE WHEN NOT b.applied THEN d.salary
            WHEN r.salary < b.min_salary AND NOT coalesce(r.salary > b.max_salary, false) THEN b.min_salary
            WHEN r.salary > b.max_salary THEN b.max_salary
            ELSE r.salary END AS salary,
       b.min_salary, b.max_salary
FROM acc_doctors d JOIN bands b USING (specialization_id) LEFT JOIN raised r USING (doctor_id, specialization_id)
