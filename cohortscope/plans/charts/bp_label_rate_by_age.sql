WITH rows AS (SELECT *, bp_label AS value, value IS NOT NULL AS counted FROM $records)
SELECT * FROM $rate_by_age
