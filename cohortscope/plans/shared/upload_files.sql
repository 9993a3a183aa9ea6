WITH split AS (
    SELECT upload_id, lines[1] AS line, lines[2:] AS body
    FROM (
        SELECT upload_id, [
            line FOR line IN regexp_split_to_array(
                regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n')
            IF NOT regexp_full_match(line, ' *')
        ] AS lines
        FROM site_uploads
    )
), headed AS (SELECT upload_id, $fields AS header, body FROM split)
SELECT upload_id, coalesce(header, []) AS header,
    CASE WHEN header IS NULL THEN 0 ELSE len(body) END AS n_lines,
    coalesce([row FOR row IN [$fields FOR line IN body] IF len(row) <= len(header)], []) AS records
FROM headed
