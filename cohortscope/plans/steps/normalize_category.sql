SELECT 'patient_records' AS source, cat, n AS count FROM $bp_labels
UNION ALL SELECT 'coded_records', cat, n FROM $bp_codes
