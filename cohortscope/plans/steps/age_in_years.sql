SELECT row_pos, age, age / 365 AS age_years FROM patient_records
