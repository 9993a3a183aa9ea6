WITH rows AS $export_charted SELECT *, 'Com cardiopatia' AS cohort FROM $case_rate_by_age
