SELECT row_pos, cholesterol, (cholesterol IS NOT DISTINCT FROM 1)::INT AS is_normal
FROM patient_records
