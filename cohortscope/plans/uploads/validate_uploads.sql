WITH files AS $upload_files, rows AS (
    SELECT upload_id, list_position(header, 'id') AS id_index, [
        CASE WHEN NOT list_contains($null_tokens, field) THEN field END
        FOR field IN list_resize(fields, len(header))
    ] AS content
    FROM (SELECT upload_id, header, unnest(records) AS fields FROM files)
), repeats AS (
    SELECT upload_id, count(*) - count(DISTINCT content) AS of_rows,
        count(*) - count(DISTINCT [content[id_index]]) AS of_ids
    FROM rows GROUP BY upload_id
)
SELECT upload_id, len(header)::INT AS n_columns, len(records) AS n_records,
    n_lines - len(records) AS n_malformed, coalesce(of_rows, 0) AS duplicate_rows,
    CASE WHEN list_contains(header, 'id') THEN coalesce(of_ids, 0) END AS duplicate_ids,
    coalesce(array_to_string([
        name FOR name IN ['age', 'gender', 'cholesterol', 'gluc'] IF NOT list_contains(header, name)
    ], ','), '') AS missing_required,
    missing_required = '' AND upload_id NOT IN (
        SELECT file FROM $upload_cells WHERE name = 'age' AND text IS NOT NULL AND number IS NULL
    ) AS accepted
FROM files LEFT JOIN repeats USING (upload_id)
