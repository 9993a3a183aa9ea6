SELECT position, name AS column_name,
    CASE WHEN count(number) < count(text) THEN 'string'
         WHEN count(text) > 0 AND count(whole) = count(text) THEN 'bigint'
         ELSE 'double' END AS data_type,
    count(text) AS non_null, count(text) - count(number) AS non_numeric
FROM (SELECT unnest(range(1, 15))::INT AS position, unnest($patient_columns) AS name)
LEFT JOIN $export_cells USING (position, name)
GROUP BY position, name
