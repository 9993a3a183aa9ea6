WITH charted AS $export_charted
SELECT 'status' AS panel, cat AS category, gender_label, count AS n, total_cat AS total,
    perc AS share
FROM (
    WITH categories AS (SELECT 0 AS position, status AS cat FROM $statuses),
    rows AS (SELECT status AS cat, gender_label FROM charted JOIN $statuses USING (status_code))
    SELECT * FROM $by_gender
)
UNION ALL SELECT 'bp', cat, gender_label, count, total_cat, perc FROM (
    WITH rows AS (SELECT bp_label AS cat, gender_label FROM charted WHERE bp_label IS NOT NULL),
    categories AS (SELECT DISTINCT 0 AS position, cat FROM rows)
    SELECT * FROM $by_gender
)
UNION ALL SELECT 'status_by_age', age_bin, gender_label, n_status, n_total, proportion FROM (
    WITH rows AS (SELECT * FROM charted) SELECT * FROM $case_rate_by_age
)
UNION ALL SELECT 'chol_by_age', age_bin, gender_label, n_sel, n_total, proportion FROM (
    WITH rows AS (SELECT *, cholesterol AS value, cholesterol IS NOT NULL AS counted FROM charted)
    SELECT * FROM $rate_by_age WHERE value = (SELECT min(cholesterol) FROM charted)
)
