SELECT v.visit_id, p.patient_id, p.first_name, p.last_name, p.phone_number, v.specialization_name
FROM vis_spec v JOIN acc_patients p USING (patient_id)
