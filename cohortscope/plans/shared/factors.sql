SELECT age_bin, gender_label, cardio >= 1 AS is_case, smoke >= 1 AS smoke, alco >= 1 AS alco,
    active < 1 AS inactive, chol_label <> 'Normal' AS high_chol, gluc_label <> 'Normal' AS high_gluc
FROM $records
