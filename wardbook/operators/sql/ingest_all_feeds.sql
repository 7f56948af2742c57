SELECT 'specializations' AS table_name, (SELECT count(*) FROM specializations) AS input_rows,
       (SELECT count(*) FROM spec_cur WHERE specialization_id IS NOT NULL) AS current_keys,
       (SELECT count(*) FROM acc_specializations) AS accepted,
       (SELECT count(*) FROM spec_cur WHERE specialization_id IS NOT NULL) - (SELECT count(*) FROM acc_specializations) AS rejected
UNION ALL
SELECT 'drugs', (SELECT count(*) FROM drugs), (SELECT count(*) FROM drug_cur WHERE drug_id IS NOT NULL),
       (SELECT count(*) FROM acc_drugs),
       (SELECT count(*) FROM drug_cur WHERE drug_id IS NOT NULL) - (SELECT count(*) FROM acc_drugs)
UNION ALL
SELECT 'doctors', (SELECT count(*) FROM doctors), (SELECT count(*) FROM doc_cur),
       (SELECT count(*) FROM acc_doctors), (SELECT count(*) FROM doc_cur) - (SELECT count(*) FROM acc_doctors)
UNION ALL
SELECT 'patients', (SELECT count(*) FROM patients), (SELECT count(*) FROM pat_cur),
       (SELECT count(*) FROM acc_patients), (SELECT count(*) FROM pat_cur) - (SELECT count(*) FROM acc_patients)
UNION ALL
SELECT 'visits', (SELECT count(*) FROM visits), (SELECT count(*) FROM vis_cur),
       (SELECT count(*) FROM acc_visits), (SELECT count(*) FROM vis_cur) - (SELECT count(*) FROM acc_visits)
UNION ALL
SELECT 'prescriptions', (SELECT count(*) FROM prescriptions), (SELECT count(*) FROM rx_cur),
       (SELECT count(*) FROM acc_prescriptions), (SELECT count(*) FROM rx_cur) - (SELECT count(*) FROM acc_prescriptions)
