WITH categories AS $levels, rows AS (SELECT gluc_label AS cat, gender_label FROM $coded)
SELECT cat AS gluc_label, gender_label, count, total_cat AS total, perc FROM $by_gender
