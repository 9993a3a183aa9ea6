SELECT * FROM patient_records ORDER BY row_pos LIMIT 200
