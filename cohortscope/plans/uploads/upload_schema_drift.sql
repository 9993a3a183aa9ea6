WITH files AS $upload_files,
headers AS (SELECT upload_id, unnest(header) AS name FROM files),
expected AS (SELECT upload_id, unnest($patient_columns) AS name FROM files),
filled AS (
    SELECT upload_id, name, count(text) AS n_values, count(number) AS n_numbers
    FROM (SELECT *, file AS upload_id FROM $upload_cells) SEMI JOIN headers USING (upload_id, name)
    GROUP BY ALL
)
SELECT upload_id, name AS column_name, 'missing' AS finding
    FROM expected ANTI JOIN headers USING (upload_id, name)
UNION SELECT upload_id, name, 'extra' FROM headers ANTI JOIN expected USING (upload_id, name)
UNION SELECT upload_id, name, 'repeated' FROM headers GROUP BY ALL HAVING count(*) > 1
UNION SELECT upload_id, name, 'text' FROM filled
    WHERE name <> 'bp_category_encoded' AND n_numbers < n_values
UNION SELECT upload_id, name, 'numeric' FROM filled
    WHERE name = 'bp_category_encoded' AND n_values > 0 AND n_numbers = n_values
UNION SELECT upload_id, name, 'empty' FROM filled WHERE n_values = 0
