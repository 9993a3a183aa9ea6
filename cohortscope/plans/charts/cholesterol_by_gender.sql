WITH categories AS $levels, rows AS (SELECT chol_label AS cat, gender_label FROM $records)
SELECT * FROM $by_gender
