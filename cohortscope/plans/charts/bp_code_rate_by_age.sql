WITH rows AS (SELECT *, bp_code AS value, true AS counted FROM $coded)
SELECT * FROM $rate_by_age
