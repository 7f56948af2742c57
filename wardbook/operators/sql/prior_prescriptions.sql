, names AS (SELECT drug_name, count(*) AS n, min(drug_id) AS drug_id FROM acc_drugs GROUP BY drug_name),
ok_orders AS (
    SELECT q.request_id, nm.drug_id, v.patient_id
    FROM renewal_requests q JOIN names nm USING (drug_name) JOIN acc_visits v USING (visit_id)
    WHERE nm.n = 1
)
SELECT o.request_id, r.prescription_id, r.visit_id, r.daily_amount, r.end_date
FROM ok_orders o JOIN acc_visits pv ON pv.patient_id = o.patient_id
JOIN acc_prescriptions r ON r.visit_id = pv.visit_id AND r.drug_id = o.drug_id
WHERE r.end_date >= DATE '2025-01-01'
