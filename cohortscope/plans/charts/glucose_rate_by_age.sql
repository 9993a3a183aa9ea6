WITH rows AS (SELECT *, gluc_label AS value, value IS NOT NULL AS counted FROM $coded)
SELECT * FROM $rate_by_age
