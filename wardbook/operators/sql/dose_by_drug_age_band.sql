, rx_age AS (
    SELECT d.drug_name, r.daily_amount, a.age
    FROM acc_prescriptions r JOIN acc_drugs d USING (drug_id)
    JOIN acc_visits v USING (visit_id) JOIN pat_age a ON a.patient_id = v.patient_id
), bands AS (
    SELECT * FROM (VALUES (0.0, 18.0), (18.0, 65.0), (65.0, 150.0)) AS b(min_age, max_age)
), q AS (
    SELECT n.drug_name, b.min_age, b.max_age
    FROM (SELECT DISTINCT drug_name FROM acc_drugs) n, bands b
), answered AS (
    SELECT q.drug_name, q.min_age, q.max_age,
           count(x.drug_name) AS n, count(x.daily_amount) AS doses, avg(x.daily_amount) AS mean_dose
    FROM q LEFT JOIN rx_age x ON x.drug_name = q.drug_name
        AND round(x.age, 0) > q.min_age AND round(x.age, 1) < q.max_age
    GROUP BY q.drug_name, q.min_age, q.max_age
)
SELECT drug_name, min_age, max_age,
       CASE WHEN doses > 0 THEN round(mean_dose, 1) ELSE 0.0 END AS average_dose,
       CASE WHEN n > 0 AND doses = 0 THEN 'no_amounts' WHEN n = 0 THEN 'no_prescriptions' ELSE 'ok' END AS status
FROM answered
