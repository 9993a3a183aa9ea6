WITH rows AS (SELECT *, cardio AS status_code FROM $coded)
SELECT gender_label, age_bin, n_total, n_status AS n_sel FROM $case_rate_by_age
