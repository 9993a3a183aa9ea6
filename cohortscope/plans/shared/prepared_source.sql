-- The relation `source`, prepared.
WITH parsed AS (
    SELECT * EXCLUDE (text) REPLACE (
        $number AS smoke,
        CASE WHEN NOT isnan(weight) THEN weight END AS weight,
        CASE WHEN NOT isnan(alco) THEN alco END AS alco)
    FROM (SELECT *, smoke AS text FROM source)
)
SELECT * REPLACE (
        CASE WHEN smoke < 0 THEN 0 WHEN smoke > 1 THEN 1 ELSE smoke END::DOUBLE AS smoke,
        CASE WHEN alco < 0 THEN 0 WHEN alco > 1 THEN 1 ELSE alco END::DOUBLE AS alco,
        CASE WHEN active < 0 THEN 0 WHEN active > 1 THEN 1 ELSE active END::DOUBLE AS active,
        CASE WHEN cardio < 0 THEN 0 WHEN cardio > 1 THEN 1 ELSE cardio END::DOUBLE AS cardio),
    age / 365 AS age_years,
    CASE gender WHEN 1 THEN 'Feminino' WHEN 2 THEN 'Masculino' END AS gender_label,
    (SELECT cat FROM $levels WHERE position = cholesterol) AS chol_label,
    (SELECT cat FROM $levels WHERE position = gluc) AS gluc_label
FROM parsed
