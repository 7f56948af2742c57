, courses AS (
    SELECT v.patient_id, d.drug_name, p.start_date, p.end_date, p.prescription_id
    FROM acc_prescriptions p JOIN acc_visits v USING (visit_id) JOIN acc_drugs d USING (drug_id)
    WHERE p.end_date > p.start_date
), marked AS (
    SELECT *, max(end_date) OVER (PARTITION BY patient_id, drug_name ORDER BY start_date, prescription_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ended
    FROM courses
), numbered AS (
    SELECT *, sum(CASE WHEN start_date <= ended THEN 0 ELSE 1 END)
                  OVER (PARTITION BY patient_id, drug_name ORDER BY start_date, prescription_id) AS episode
    FROM marked
)
SELECT patient_id, drug_name, min(start_date) AS episode_start, max(end_date) AS episode_end, count(*) AS courses,
       CAST(max(end_date) - min(start_date) AS INTEGER) AS days
FROM numbered GROUP BY patient_id, drug_name, episode
