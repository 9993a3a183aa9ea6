WITH categories AS $bp_labels, rows AS (SELECT bp_label AS cat, gender_label FROM $records)
SELECT * FROM $by_gender
