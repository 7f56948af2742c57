, per_name AS (
    SELECT specialization_name, count(*) AS visits,
           count(*) FILTER (WHERE registration_date IS NOT NULL AND discharge_date IS NOT NULL) AS stays,
           avg(datediff('day', registration_date, discharge_date))
               FILTER (WHERE registration_date IS NOT NULL AND discharge_date IS NOT NULL) AS mean_stay
    FROM vis_spec GROUP BY specialization_name
), answered AS (
    SELECT r.request_id, r.specialization_name,
        CASE WHEN r.specialization_name IS NULL
                  OR r.specialization_name NOT IN (SELECT specialization_name FROM acc_specializations)
                 THEN 'unknown_specialization'
             WHEN coalesce(p.visits, 0) > 0 AND p.stays = 0 THEN 'no_stay_lengths'
             WHEN coalesce(p.visits, 0) = 0 THEN 'no_visits'
             ELSE 'ok' END AS status,
        p.mean_stay
    FROM stay_requests r LEFT JOIN per_name p USING (specialization_name)
)
SELECT request_id, specialization_name,
       CASE WHEN status = 'ok' THEN mean_stay ELSE 0.0 END AS average_stay, status
FROM answered
