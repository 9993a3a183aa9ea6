WITH categories AS $bp_codes, rows AS (SELECT bp_code AS cat, gender_label FROM $coded)
SELECT * FROM $by_gender
