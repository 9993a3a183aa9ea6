SELECT 0 AS page, (row_number() OVER (ORDER BY row_pos))::INT AS position, *
FROM patient_records ORDER BY row_pos LIMIT 10
