, days AS (
    SELECT CAST(d AS DATE) AS day FROM range(DATE '2016-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d)
)
SELECT days.day, v.specialization_name, count(*) AS in_care
FROM days JOIN vis_spec v
  ON v.registration_date <= days.day AND (v.discharge_date IS NULL OR v.discharge_date > days.day)
GROUP BY 1, 2
