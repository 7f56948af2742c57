SELECT s.specialization_name, max(d.salary) AS max_salary, min(d.salary) AS min_salary,
       CAST(sum(d.salary) AS DECIMAL(18, 2)) AS salaries_sum,
       CAST(sum(d.salary) AS DOUBLE) / count(d.salary) AS avg_salary
FROM acc_doctors d JOIN acc_specializations s USING (specialization_id)
GROUP BY s.specialization_name
