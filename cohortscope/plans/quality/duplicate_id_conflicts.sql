WITH rows AS (
    SELECT * REPLACE (
        if(isnan(weight), NULL, weight) AS weight, if(isnan(alco), NULL, alco) AS alco)
    FROM patient_records WHERE id IS NOT NULL
)
SELECT id, count(*) AS n_rows,
    count(DISTINCT (age, gender, height, weight, ap_hi, ap_lo, cholesterol, gluc, smoke, alco,
                    active, cardio, bp_category_encoded)) AS n_versions,
    coalesce(array_to_string(list_where($patient_columns[2:], [n > 1 FOR n IN [
        count(DISTINCT [age]), count(DISTINCT [gender]), count(DISTINCT [height]),
        count(DISTINCT [weight]), count(DISTINCT [ap_hi]), count(DISTINCT [ap_lo]),
        count(DISTINCT [cholesterol]), count(DISTINCT [gluc]), count(DISTINCT [smoke]),
        count(DISTINCT [alco]), count(DISTINCT [active]), count(DISTINCT [cardio]),
        count(DISTINCT [bp_category_encoded])]]), ','), '') AS differing,
    min(row_pos) AS first_row_pos, max(row_pos) AS last_row_pos
FROM rows GROUP BY id HAVING count(*) > 1
