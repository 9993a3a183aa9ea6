SELECT DISTINCT smoke FROM patient_records WHERE smoke IS NOT NULL
