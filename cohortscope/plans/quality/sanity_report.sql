WITH rows AS (SELECT * FROM patient_records) SELECT *, false AS columns_missing FROM $violations
