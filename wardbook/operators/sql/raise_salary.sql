, orders AS (
    SELECT q.*, count(*) OVER (PARTITION BY specialization_id) AS n_orders FROM raise_requests q
), valid AS (
    SELECT specialization_id, pct FROM orders WHERE n_orders = 1 AND pct IS NOT NULL
), per_doctor AS (
    SELECT d.specialization_id, d.salary AS before,
           CASE WHEN v.pct IS NULL THEN d.salary
                WHEN round(d.salary * (100 + v.pct) * 0.01, 2) > s.max_salary THEN s.max_salary
                WHEN round(d.salary * (100 + v.pct) * 0.01, 2) < s.min_salary THEN s.min_salary
                ELSE round(d.salary * (100 + v.pct) * 0.01, 2) END AS after
    FROM acc_doctors d LEFT JOIN valid v USING (specialization_id)
    JOIN acc_specializations s USING (specialization_id)
), per_spec AS (
    SELECT specialization_id, count(*) AS doctors,
           count(*) FILTER (WHERE before IS DISTINCT FROM after) AS changed
    FROM per_doctor GROUP BY specialization_id
), statused AS (
    SELECT o.request_id, o.specialization_id,
        CASE WHEN o.pct IS NULL THEN 'refused_null_pct'
             WHEN o.n_orders > 1 THEN 'refused_repeated'
             WHEN coalesce(p.doctors, 0) = 0 THEN 'no_doctors'
             ELSE 'ok' END AS status, p.changed
    FROM orders o LEFT JOIN per_spec p USING (specialization_id)
)
SELECT request_id, specialization_id, status,
       CAST(CASE WHEN status = 'ok' THEN changed ELSE 0 END AS BIGINT) AS doctors_changed
FROM statused
