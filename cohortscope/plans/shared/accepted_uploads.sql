SELECT * FROM $upload_files
WHERE list_has_all(header, ['age', 'gender', 'cholesterol', 'gluc']) AND upload_id NOT IN (
    SELECT file FROM $upload_cells WHERE name = 'age' AND text IS NOT NULL AND number IS NULL)
