, discharged AS (
    SELECT v.specialization_name, v.patient_id,
           EXISTS (SELECT 1 FROM acc_visits n
                   WHERE n.patient_id = v.patient_id AND n.visit_id <> v.visit_id
                     AND datediff('day', v.discharge_date, n.registration_date) BETWEEN 1 AND 30) AS back
    FROM vis_spec v WHERE v.discharge_date IS NOT NULL
)
SELECT specialization_name, count(*) AS discharges, count(*) FILTER (WHERE back) AS readmissions,
       count(DISTINCT patient_id) FILTER (WHERE back) AS patients,
       count(*) FILTER (WHERE back) / count(*) AS readmission_rate
FROM discharged GROUP BY specialization_name
