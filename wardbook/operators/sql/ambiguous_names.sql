SELECT 'drugs' AS table_name, drug_name AS name, count(*) AS ids,
       string_agg(CAST(drug_id AS VARCHAR), ',' ORDER BY drug_id) AS id_list
FROM acc_drugs GROUP BY drug_name HAVING count(*) >= 2
UNION ALL
SELECT 'specializations', specialization_name, count(*),
       string_agg(specialization_id, ',' ORDER BY specialization_id)
FROM acc_specializations GROUP BY specialization_name HAVING count(*) >= 2
