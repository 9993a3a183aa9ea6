WITH rows AS (
    SELECT id, cardio, coalesce(COLUMNS('age_bin|gender_label|chol_label|gluc_label'), 'unknown')
    FROM $records
)
SELECT coalesce(age_bin, 'all') AS age_bin, coalesce(gender_label, 'all') AS gender_label,
    coalesce(chol_label, 'all') AS chol_label, coalesce(gluc_label, 'all') AS gluc_label,
    count(*) AS n_records, count(DISTINCT id) AS n_patients, count(cardio) AS n_total,
    count(*) FILTER (cardio >= 1) AS n_status, coalesce(avg(cardio), 0) AS proportion
FROM rows GROUP BY CUBE (age_bin, gender_label, chol_label, gluc_label) HAVING count(*) > 0
