, names AS (SELECT drug_name, count(*) AS n, min(drug_id) AS drug_id FROM acc_drugs GROUP BY drug_name)
SELECT q.request_id, CASE WHEN nm.n = 1 THEN nm.drug_id END AS drug_id, v.patient_id,
    CASE WHEN nm.n IS NULL THEN 'unknown_drug' WHEN nm.n > 1 THEN 'ambiguous_drug'
         WHEN v.visit_id IS NULL THEN 'unknown_visit' ELSE 'ok' END AS status
FROM renewal_requests q LEFT JOIN names nm USING (drug_name) LEFT JOIN acc_visits v USING (visit_id)
