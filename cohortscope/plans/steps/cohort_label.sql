WITH names AS $cohort_names
SELECT row_pos,
    (SELECT cohort FROM names WHERE metric = 'smoke' AND status_code = trunc(smoke)) AS smoke,
    (SELECT cohort FROM names WHERE metric = 'alco' AND status_code = trunc(alco)) AS alco,
    (SELECT cohort FROM names WHERE metric = 'active' AND status_code = active) AS active,
    (SELECT cohort FROM names WHERE metric = 'cardio' AND status_code = cardio) AS cardio
FROM $prepared
