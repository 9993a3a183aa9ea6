WITH cells AS $export_cells SELECT * EXCLUDE (file, record_no) FROM $typed_cells
