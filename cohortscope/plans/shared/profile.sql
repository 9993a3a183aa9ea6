WITH content AS (SELECT * EXCLUDE (row_pos, received_ts) FROM $prepared),
counts AS (SELECT count(COLUMNS(*)) FROM content)
SELECT list_position(
        $patient_columns || ['site_id', 'exam_ts', 'note']
        || ['age_years', 'gender_label', 'chol_label', 'gluc_label'], column_name) AS position,
    column_name, non_null, (SELECT count(*) FROM content) - non_null AS missing
FROM counts UNPIVOT (non_null FOR column_name IN (COLUMNS(*)))
