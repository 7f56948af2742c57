, stays AS (
    SELECT specialization_name, avg(datediff('day', registration_date, discharge_date)) AS average_stay
    FROM vis_spec WHERE registration_date IS NOT NULL AND discharge_date IS NOT NULL
    GROUP BY specialization_name
)
SELECT s.specialization_id, s.specialization_name, coalesce(st.average_stay, 0.0) AS average_stay
FROM acc_specializations s LEFT JOIN stays st USING (specialization_name)
