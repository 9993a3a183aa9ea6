WITH cells AS (
    SELECT scope, name, value
    FROM (SELECT *, gender AS scope FROM patient_records)
    UNPIVOT (value FOR name IN (
        age, gender, height, weight, ap_hi, ap_lo, cholesterol, gluc, alco, active, cardio))
    WHERE NOT isnan(value)
)
SELECT rule_id,
    coalesce(checked_column NOT IN ('age', 'gender', 'height', 'weight', 'ap_hi', 'ap_lo',
        'cholesterol', 'gluc', 'alco', 'active', 'cardio'), true) AS column_missing,
    CASE WHEN NOT column_missing THEN count(value) END AS n_checked,
    CASE WHEN NOT column_missing
         THEN count(*) FILTER ((value < min_value AND NOT isnan(min_value)) OR value > max_value)
         END AS violations
FROM range_rules LEFT JOIN cells ON name = checked_column AND (gender IS NULL OR gender = scope)
GROUP BY rule_id, checked_column
