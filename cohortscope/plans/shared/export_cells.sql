-- One row per record of the export and column.
SELECT *, $number AS number, $integer AS whole
FROM (
    SELECT file_name AS file, line_no AS record_no, position, $patient_columns[position] AS name,
        CASE WHEN NOT list_contains($null_tokens, fields[position]) THEN fields[position] END
            AS text
    FROM (SELECT *, unnest(range(1, 15))::INT AS position FROM $export_lines WHERE kind = 'record')
)
