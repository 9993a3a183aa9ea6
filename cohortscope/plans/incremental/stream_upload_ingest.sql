WITH cells AS $upload_cells, extras AS (
    SELECT file, record_no, coalesce(array_to_string([
        header[place] || '=' || fields[place] FOR place IN range(1, len(fields) + 1)
        IF list_position(header, header[place]) = place
            AND NOT list_contains($patient_columns || $derived_columns, header[place])
            AND NOT list_contains($null_tokens, fields[place])
    ], chr(10)), '') AS extras
    FROM (SELECT upload_id AS file, header, unnest(records) AS fields,
              generate_subscripts(records, 1) AS record_no FROM $accepted_uploads)
), source AS (SELECT * REPLACE (smoke::VARCHAR AS smoke) FROM $typed_cells)
SELECT file AS upload_id, * EXCLUDE (file) FROM $prepared_source JOIN extras USING (file, record_no)
