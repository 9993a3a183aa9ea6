SELECT row_pos, id AS patient_id, ap_hi AS systolic, ap_lo AS diastolic FROM patient_records
