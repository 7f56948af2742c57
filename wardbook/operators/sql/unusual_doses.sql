, running AS (
    SELECT p.prescription_id, v.patient_id, d.drug_name, CAST(floor(a.age) AS INTEGER) AS age, p.daily_amount
    FROM acc_prescriptions p JOIN acc_drugs d USING (drug_id) JOIN acc_visits v USING (visit_id)
    JOIN pat_age a ON a.patient_id = v.patient_id
    WHERE p.end_date >= DATE '2025-01-01' AND (p.start_date IS NULL OR p.start_date <= DATE '2025-01-01') AND p.daily_amount IS NOT NULL
), doses AS (
    SELECT d.drug_name, round(a.age, 0) AS age0, round(a.age, 1) AS age1, p.daily_amount
    FROM acc_prescriptions p JOIN acc_drugs d USING (drug_id) JOIN acc_visits v USING (visit_id)
    JOIN pat_age a ON a.patient_id = v.patient_id
), averages AS (
    SELECT r.drug_name, r.age, round(avg(x.daily_amount), 1) AS average_dose
    FROM (SELECT DISTINCT drug_name, age FROM running) r
    JOIN doses x ON x.drug_name = r.drug_name AND x.age0 > greatest(r.age - 5, 0) AND x.age1 < least(r.age + 5, 150)
    GROUP BY r.drug_name, r.age
)
SELECT r.prescription_id, r.patient_id, r.drug_name, r.age, r.daily_amount, a.average_dose
FROM running r JOIN averages a USING (drug_name, age)
WHERE r.daily_amount > 2 * a.average_dose
