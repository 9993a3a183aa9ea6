WITH cells AS $upload_cells
SELECT file AS upload_id, * EXCLUDE (file) FROM $typed_cells
WHERE file IN (SELECT min(upload_id) FROM site_uploads GROUP BY site_id, csv_text)
    AND file IN (SELECT upload_id FROM $upload_files
                 WHERE list_has_all(header, ['age', 'gender', 'cholesterol', 'gluc']))
