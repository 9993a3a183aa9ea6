WITH gaps AS (
    SELECT cardio, list_where($patient_columns, [
        id IS NULL, age IS NULL, gender IS NULL, height IS NULL, weight IS NULL, ap_hi IS NULL,
        ap_lo IS NULL, cholesterol IS NULL, gluc IS NULL, smoke IS NULL, alco IS NULL,
        active IS NULL, cardio IS NULL, bp_category_encoded IS NULL]) AS names
    FROM $prepared
)
SELECT coalesce(array_to_string(names, ','), '') AS pattern, len(names)::INT AS n_missing,
    count(*) AS n_rows, count(*) / (SELECT count(*) FROM gaps) AS share,
    avg((cardio >= 1)::INT) AS case_rate
FROM gaps GROUP BY names
