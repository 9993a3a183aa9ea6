WITH seen AS (
    SELECT 'chol' AS variable, chol_label AS cat FROM $coded
    UNION SELECT 'gluc', gluc_label FROM $coded
), numbered AS (
    SELECT variable, cat, row_number() OVER (PARTITION BY variable ORDER BY position) AS place
    FROM seen JOIN $levels USING (cat)
)
SELECT variable, place::INT AS position, cat AS label, cat AS value, place = 1 AS is_default
FROM numbered
