SELECT count(*) - count(DISTINCT [id]) AS duplicate_keys FROM patient_records
