SELECT *, $fields AS fields,
    CASE WHEN coalesce(regexp_full_match(line, ' *'), true) THEN 'skipped'
         WHEN line = array_to_string($patient_columns, ',') THEN 'skipped'
         WHEN len(fields) <= 14 THEN 'record'
         ELSE 'malformed' END AS kind
FROM patient_lines
