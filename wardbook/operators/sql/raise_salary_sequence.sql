, seqs AS (
    SELECT specialization_id, list(pct ORDER BY request_id) AS pcts
    FROM raise_requests WHERE pct IS NOT NULL GROUP BY specialization_id
)
SELECT d.doctor_id, d.specialization_id,
    CASE WHEN q.pcts IS NULL OR d.salary IS NULL THEN d.salary
         ELSE list_reduce(q.pcts, lambda acc, p:
                CASE WHEN CAST(round(acc * (100 + p) * 0.01, 2) AS DECIMAL(8, 2)) > s.max_salary THEN s.max_salary
                     WHEN CAST(round(acc * (100 + p) * 0.01, 2) AS DECIMAL(8, 2)) < s.min_salary THEN s.min_salary
                     ELSE CAST(round(acc * (100 + p) * 0.01, 2) AS DECIMAL(8, 2)) END,
              d.salary) END AS salary
FROM acc_doctors d LEFT JOIN seqs q USING (specialization_id)
JOIN acc_specializations s USING (specialization_id)
