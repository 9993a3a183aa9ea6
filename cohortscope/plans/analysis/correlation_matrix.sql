WITH cells AS (
    SELECT row_pos, measure AS name, value FROM $measures
    UNION ALL SELECT row_pos, name, floor(value)
        FROM $records UNPIVOT (value FOR name IN (smoke, alco, active, cardio))
    UNION ALL SELECT row_pos, name, value
        FROM patient_records UNPIVOT (value FOR name IN (gender, cholesterol, gluc))
        WHERE value BETWEEN 1 AND if(name = 'gender', 2, 3)
), pairs AS (
    SELECT variable_a, unnest(names) AS variable_b
    FROM (SELECT names, unnest(names) AS variable_a
          FROM (SELECT ['age_years'] || $patient_columns[3:13] AS names))
), measured AS (
    SELECT a.name AS variable_a, b.name AS variable_b, count(*) AS n,
        CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
             THEN corr(a.value, b.value) END AS correlation
    FROM cells AS a JOIN cells AS b USING (row_pos) WHERE a.name < b.name GROUP BY ALL
)
SELECT variable_a, variable_b, coalesce(n, 0) AS n, correlation
FROM pairs LEFT JOIN measured USING (variable_a, variable_b) WHERE variable_a < variable_b
