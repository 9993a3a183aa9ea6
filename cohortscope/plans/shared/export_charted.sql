-- What the charts need of each record of the export.
SELECT max(number) FILTER (name = 'age') / 365 AS age_years, $age_bin AS age_bin,
    CASE max(number) FILTER (name = 'gender') WHEN 1 THEN 'Feminino' WHEN 2 THEN 'Masculino' END
        AS gender_label,
    max(number) FILTER (name = 'cholesterol' AND number IN (1, 2, 3)) AS cholesterol,
    (max(number) FILTER (name = 'cardio') >= 1)::INT AS status_code,
    max(category) FILTER (name = 'bp_category_encoded') AS bp_label
FROM (
    SELECT *, CASE
        WHEN count(text) OVER own > count(number) OVER own
            THEN regexp_replace(text, $padding, '', 'g')
        WHEN bool_and(number = floor(number) AND abs(number) < 1e15) OVER own
            THEN TRY_CAST(number AS BIGINT)::VARCHAR END AS category
    FROM $export_cells WINDOW own AS (PARTITION BY name)
)
GROUP BY record_no
