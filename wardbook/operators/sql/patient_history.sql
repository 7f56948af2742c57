, req AS (
    SELECT request_id,
           CASE WHEN regexp_full_match(patient_id, '[0-9]{10}') THEN '0' || patient_id ELSE patient_id END AS patient_id
    FROM history_requests
), lines AS (
    SELECT q.request_id, v.patient_id, v.visit_id, v.registration_date, v.discharge_date,
           v.discharge_date IS NULL AS is_ongoing, v.specialization_name, r.prescription_id, d.drug_name,
           r.daily_amount, r.start_date, r.end_date
    FROM req q JOIN vis_spec v USING (patient_id)
    JOIN acc_prescriptions r USING (visit_id) JOIN acc_drugs d USING (drug_id)
)
SELECT *,
    CASE WHEN is_ongoing
         THEN 'Stay since ' || coalesce(CAST(registration_date AS VARCHAR), '') || ', still admitted,'
         ELSE 'Stay from ' || coalesce(CAST(registration_date AS VARCHAR), '') || ' to '
              || coalesce(CAST(discharge_date AS VARCHAR), '') || ',' END
    || ' under ' || coalesce(specialization_name, '') || ': prescribed ' || coalesce(drug_name, '')
    || ', daily dose ' || coalesce(CAST(daily_amount AS VARCHAR), 'unknown')
    || ', from ' || coalesce(CAST(start_date AS VARCHAR), 'an unknown date')
    || ' to ' || coalesce(CAST(end_date AS VARCHAR), 'an unknown date') || '.' AS line
FROM lines
