WITH categories AS $levels, rows AS (SELECT gluc_label AS cat, gender_label FROM $coded)
SELECT * FROM $by_gender
