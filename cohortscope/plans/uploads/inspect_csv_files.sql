WITH names AS (
    SELECT *, list_filter(header || $derived_columns,
        lambda name, place: list_position(header || $derived_columns, name) = place) AS names
    FROM $accepted_uploads
), columns AS (
    SELECT upload_id, position, name, len(records) AS n_records, [
        fields[list_position(header, coalesce(
            ['age', 'gender', 'cholesterol', 'gluc'][list_position($derived_columns, name)], name))]
        FOR fields IN records] AS fields
    FROM (SELECT *, unnest(names) AS name, generate_subscripts(names, 1)::INT AS position FROM names)
), cells AS (
    SELECT *, $number AS number, $integer AS whole,
        name IN ('smoke', 'alco', 'active', 'cardio', 'age_years') AS is_number
    FROM (SELECT *, CASE WHEN NOT list_contains($null_tokens, field) THEN field END AS text
          FROM (SELECT * EXCLUDE (fields), unnest(fields || [NULL]) AS field FROM columns))
)
SELECT upload_id, position, name AS column_name,
    CASE WHEN is_number THEN 'double'
         WHEN list_contains($derived_columns, name) OR count(number) < count(text) THEN 'string'
         WHEN count(text) > 0 AND count(whole) = count(text) THEN 'bigint'
         ELSE 'double' END AS data_type,
    CASE WHEN is_number THEN count(number)
         WHEN name = 'gender_label' THEN count(*) FILTER (number IN (1, 2))
         WHEN name IN ('chol_label', 'gluc_label') THEN count(*) FILTER (number IN (1, 2, 3))
         ELSE count(text) END AS non_null,
    n_records - non_null AS missing
FROM cells GROUP BY upload_id, position, name, is_number, n_records
