WITH cells AS (
    SELECT record_no, name, number,
        CASE WHEN name IN ('smoke', 'alco', 'active', 'cardio')
             THEN CASE WHEN number <= 0 THEN 0 WHEN number > 1 THEN 1 ELSE number END::VARCHAR
             WHEN count(whole) OVER col = count(text) OVER col THEN whole::VARCHAR
             WHEN count(number) OVER col = count(text) OVER col
             THEN CASE WHEN number = 0 THEN 0 ELSE number END::VARCHAR
             ELSE text END AS value
    FROM $export_cells WINDOW col AS (PARTITION BY name)
), rows AS (
    SELECT list(value ORDER BY name) AS content, max(value) FILTER (name = 'id') AS id,
        max(number) FILTER (name = 'age') AS age,
        max(number) FILTER (name = 'gender' AND number IN (1, 2)) AS gender,
        max(number) FILTER (name = 'cholesterol' AND number IN (1, 2, 3)) AS cholesterol,
        max(number) FILTER (name = 'gluc' AND number IN (1, 2, 3)) AS gluc,
        max(number) FILTER (name = 'height') AS height,
        max(number) FILTER (name = 'weight') AS weight,
        max(number) FILTER (name = 'ap_hi') AS ap_hi,
        max(number) FILTER (name = 'ap_lo') AS ap_lo
    FROM cells GROUP BY record_no
)
SELECT 'shape' AS section, 'rows' AS item, count(*) AS value FROM rows
UNION ALL SELECT 'shape', 'columns', 18
UNION ALL SELECT 'missing', name, count(record_no) - count(value)
    FROM (SELECT unnest($patient_columns) AS name) LEFT JOIN cells USING (name) GROUP BY name
UNION ALL SELECT 'missing', 'age_years', count(*) - count(age) FROM rows
UNION ALL SELECT 'missing', 'gender_label', count(*) - count(gender) FROM rows
UNION ALL SELECT 'missing', 'chol_label', count(*) - count(cholesterol) FROM rows
UNION ALL SELECT 'missing', 'gluc_label', count(*) - count(gluc) FROM rows
UNION ALL SELECT 'duplicates', 'rows', count(*) - count(DISTINCT content) FROM rows
UNION ALL SELECT 'duplicates', 'id', count(*) - count(DISTINCT [id]) FROM rows
UNION ALL SELECT 'sanity', rule, violations FROM $violations
