WITH accepted AS (
    SELECT * FROM $upload_classes
    QUALIFY NOT (has_codes AND bool_or(bad_code) OVER (PARTITION BY upload_id))
), options AS (
    SELECT DISTINCT upload_id, has_codes, if(has_codes, TRY_CAST(number AS BIGINT), NULL) AS code,
        if(has_codes, code::VARCHAR, regexp_replace(text, $padding, '', 'g')) AS bp_label
    FROM accepted
)
SELECT upload_id, if(has_codes, 'code', 'label') AS kind,
    (row_number() OVER (PARTITION BY upload_id ORDER BY code, $severity, bp_label))::INT
        AS position,
    if(has_codes, 'Código ', '') || bp_label AS label, bp_label AS value, position = 1 AS is_default
FROM options
