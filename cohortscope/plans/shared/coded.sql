-- The prepared coded registry with its age band and code text.
WITH source AS (SELECT * FROM coded_records)
SELECT *, $age_bin AS age_bin, bp_category_encoded::VARCHAR AS bp_code FROM $prepared_source
