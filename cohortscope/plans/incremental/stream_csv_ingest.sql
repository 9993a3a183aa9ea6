WITH cells AS $export_cells
SELECT file_name, count(*) AS n_lines, count(*) FILTER (kind = 'skipped') AS n_skipped,
    count(*) FILTER (kind = 'malformed') AS n_quarantined, count(record_no) AS n_loaded,
    count(*) FILTER (list_bool_or($broken)) AS n_invalid, count(*) FILTER (cardio >= 1) AS n_cases
FROM $export_lines LEFT JOIN $typed_cells ON record_no = line_no
GROUP BY file_name
