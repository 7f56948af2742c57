SELECT patient_id, gender AS gender_given,
       CASE WHEN gender IS NOT NULL THEN id_gender END AS gender,
       (CASE WHEN gender IS NOT NULL THEN id_gender END) IS DISTINCT FROM gender AS changed
FROM pat_id
