WITH rows AS (SELECT *, cardio AS status_code FROM $records) SELECT * FROM $case_rate_by_age
