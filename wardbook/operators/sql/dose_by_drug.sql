, rx_age AS (
    SELECT d.drug_name, r.daily_amount, a.age
    FROM acc_prescriptions r JOIN acc_drugs d USING (drug_id)
    JOIN acc_visits v USING (visit_id) JOIN pat_age a ON a.patient_id = v.patient_id
), per_name AS (
    SELECT drug_name, round(avg(daily_amount), 1) AS average_dose
    FROM rx_age WHERE round(age, 0) > 0 AND round(age, 1) < 150
    GROUP BY drug_name
)
SELECT d.drug_id, d.drug_name, coalesce(p.average_dose, 0.0) AS average_dose
FROM acc_drugs d LEFT JOIN per_name p USING (drug_name)
