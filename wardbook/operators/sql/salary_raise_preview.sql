SELECT q.request_id, d.doctor_id, d.first_name, d.last_name, d.gender, d.salary AS old_salary,
       CAST(d.salary * (100 + q.pct) * 0.01 AS DECIMAL(18, 6)) AS new_salary
FROM raise_requests q JOIN acc_doctors d USING (specialization_id)
