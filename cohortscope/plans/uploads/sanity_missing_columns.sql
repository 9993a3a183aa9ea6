WITH rows AS (
    SELECT file AS upload_id,
        max(number) FILTER (name = 'height') AS height,
        max(number) FILTER (name = 'weight') AS weight,
        max(number) FILTER (name = 'ap_hi') AS ap_hi,
        max(number) FILTER (name = 'ap_lo') AS ap_lo
    FROM $upload_cells GROUP BY file, record_no
), counts AS (
    SELECT upload_id, position, count(*) AS n
    FROM (SELECT upload_id, unnest(list_where(range(1, 6), $broken)) AS position FROM rows)
    GROUP BY ALL
), checks AS (
    SELECT upload_id, position, NOT list_has_all(header,
        CASE position WHEN 4 THEN ['height'] WHEN 5 THEN ['weight'] ELSE ['ap_hi', 'ap_lo'] END
    ) AS columns_missing
    FROM (SELECT *, unnest(range(1, 6))::INT AS position FROM $upload_files)
)
SELECT upload_id, position,
    CASE WHEN NOT columns_missing THEN $rule_names[position]
         WHEN position = 4 THEN 'height: coluna ausente'
         WHEN position = 5 THEN 'weight: coluna ausente'
         ELSE 'ap_hi/ap_lo: coluna(s) ausente(s)' END AS rule,
    CASE WHEN NOT columns_missing THEN coalesce(n, 0) END AS violations, columns_missing
FROM checks LEFT JOIN counts USING (upload_id, position)
WHERE NOT (columns_missing AND position IN (2, 3))
