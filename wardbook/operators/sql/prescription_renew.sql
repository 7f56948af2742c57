, names AS (SELECT drug_name, count(*) AS n, min(drug_id) AS drug_id FROM acc_drugs GROUP BY drug_name),
ok_orders AS (
    SELECT q.request_id, q.visit_id, q.end_date, q.daily_amount, nm.drug_id, v.patient_id,
           row_number() OVER (ORDER BY q.request_id) AS rnk
    FROM renewal_requests q JOIN names nm USING (drug_name) JOIN acc_visits v USING (visit_id)
    WHERE nm.n = 1
),
rx_patient AS (
    SELECT r.*, v.patient_id FROM acc_prescriptions r JOIN acc_visits v USING (visit_id)
)
SELECT r.prescription_id, r.drug_id, r.visit_id, r.start_date,
    CASE WHEN r.end_date >= DATE '2025-01-01' AND EXISTS (
            SELECT 1 FROM ok_orders o WHERE o.patient_id = r.patient_id AND o.drug_id = r.drug_id)
         THEN DATE '2025-01-01' ELSE r.end_date END AS end_date,
    r.daily_amount
FROM rx_patient r
UNION ALL
SELECT (SELECT coalesce(max(prescription_id), 0) FROM acc_prescriptions) + o.rnk AS prescription_id,
    o.drug_id, o.visit_id, DATE '2025-01-01' AS start_date,
    CASE WHEN o.end_date >= DATE '2025-01-01' AND EXISTS (
            SELECT 1 FROM ok_orders l WHERE l.patient_id = o.patient_id AND l.drug_id = o.drug_id
                AND l.request_id > o.request_id)
         THEN DATE '2025-01-01' ELSE o.end_date END AS end_date,
    o.daily_amount
FROM ok_orders o
