SELECT d.doctor_id, d.salary AS salary_given,
       CASE WHEN d.salary > s.max_salary THEN s.max_salary WHEN d.salary < s.min_salary THEN s.min_salary
            ELSE d.salary END AS salary,
       (CASE WHEN d.salary > s.max_salary THEN s.max_salary WHEN d.salary < s.min_salary THEN s.min_salary
             ELSE d.salary END) IS DISTINCT FROM d.salary AS changed
FROM doc_cur d JOIN spec_cur s ON s.specialization_id = d.specialization_id
