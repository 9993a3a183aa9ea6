WITH source AS (SELECT * FROM patient_records) SELECT * FROM $prepared_source
