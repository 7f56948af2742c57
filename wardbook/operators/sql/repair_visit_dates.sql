SELECT visit_id, coalesce(registration_date, DATE '2025-01-01') AS registration_date,
       CASE WHEN registration_date IS NOT NULL AND discharge_date < registration_date
            THEN registration_date ELSE discharge_date END AS discharge_date,
       registration_date IS NULL AS registration_defaulted,
       coalesce(registration_date IS NOT NULL AND discharge_date < registration_date, false) AS discharge_moved
FROM vis_cur
