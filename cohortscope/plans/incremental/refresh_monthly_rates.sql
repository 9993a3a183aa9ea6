SELECT date_trunc('month', exam_ts)::DATE AS exam_month, age_bin, gender_label, count(*) AS n_total,
    count(*) FILTER (cardio >= 1) AS n_status,
    count(*) FILTER (date_trunc('month', received_ts) > exam_ts) AS n_late,
    avg(cardio) AS proportion
FROM $records
WHERE exam_ts IS NOT NULL AND cardio IS NOT NULL AND age_bin || gender_label IS NOT NULL
GROUP BY exam_month, age_bin, gender_label
