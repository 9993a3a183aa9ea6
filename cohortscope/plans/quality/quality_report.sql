WITH rows AS (SELECT * EXCLUDE (row_pos, received_ts) FROM $prepared)
SELECT 'shape' AS section, 'rows' AS item, count(*) AS value FROM rows
UNION ALL SELECT 'shape', 'columns', 21
UNION ALL SELECT 'missing', column_name, missing FROM $profile
UNION ALL SELECT 'duplicates', 'rows', count(*) - count(DISTINCT rows) FROM rows
UNION ALL SELECT 'duplicates', 'id', count(*) - count(DISTINCT [id]) FROM rows
UNION ALL SELECT 'sanity', rule, violations FROM $violations
