, six AS (
    SELECT patient_id, date_of_birth, substr(patient_id, 1, 6) AS s FROM pat_cur
), fixed AS (
    SELECT patient_id, date_of_birth,
        CASE WHEN substr(s, 3, 1) IN ('2','3','4','5','6','7','8','9')
             THEN substr(s, 1, 2) || CASE WHEN substr(s, 4, 1) IN ('3','4','5','6','7','8','9') THEN '0' ELSE '1' END || substr(s, 4, 3)
             ELSE s END AS s
    FROM six
)
SELECT patient_id,
       CASE WHEN date_of_birth IS NOT NULL AND regexp_full_match(s, '[0-9]{6}')
            THEN try_strptime('20' || s, '%Y%m%d')::DATE END AS date_of_birth
FROM fixed
