SELECT specialization_name, count(*) AS visits_number FROM vis_spec GROUP BY specialization_name
