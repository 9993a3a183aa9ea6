-- One row per uploaded record and patient column.
WITH rows AS (
    SELECT upload_id AS file, header, unnest(records) AS fields,
        generate_subscripts(records, 1) AS record_no
    FROM $upload_files
), found AS (
    SELECT file, record_no, name, fields[list_position(header, name)] AS field
    FROM (SELECT *, unnest($patient_columns) AS name FROM rows)
)
SELECT *, $number AS number, $integer AS whole
FROM (SELECT *, CASE WHEN NOT list_contains($null_tokens, field) THEN field END AS text FROM found)
