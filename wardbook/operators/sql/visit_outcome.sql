, names AS (SELECT drug_name, count(*) AS n, min(drug_id) AS drug_id FROM acc_drugs GROUP BY drug_name),
checked AS (
    SELECT q.request_id, q.end_date, CASE WHEN nm.n = 1 THEN nm.drug_id END AS drug_id, v.patient_id,
        CASE WHEN nm.n IS NULL THEN 'unknown_drug' WHEN nm.n > 1 THEN 'ambiguous_drug'
             WHEN v.visit_id IS NULL THEN 'unknown_visit' ELSE 'ok' END AS status
    FROM renewal_requests q LEFT JOIN names nm USING (drug_name) LEFT JOIN acc_visits v USING (visit_id)
),
ok_orders AS (
    SELECT *, row_number() OVER (ORDER BY request_id) AS rnk FROM checked WHERE status = 'ok'
),
rx_patient AS (
    SELECT r.*, v.patient_id FROM acc_prescriptions r JOIN acc_visits v USING (visit_id)
)
SELECT c.request_id, c.status,
    CASE WHEN c.status = 'ok'
         THEN (SELECT coalesce(max(prescription_id), 0) FROM acc_prescriptions) + o.rnk END AS new_prescription_id,
    CAST(CASE WHEN c.status <> 'ok' THEN 0 ELSE
        (SELECT count(*) FROM rx_patient r WHERE r.patient_id = c.patient_id AND r.drug_id = c.drug_id
            AND r.end_date >= DATE '2025-01-01')
      + (SELECT count(*) FROM ok_orders e WHERE e.patient_id = c.patient_id AND e.drug_id = c.drug_id
            AND e.request_id < c.request_id AND e.end_date >= DATE '2025-01-01') END AS BIGINT) AS closed
FROM checked c LEFT JOIN ok_orders o USING (request_id)
