WITH exams AS (
    SELECT * FROM $records WHERE id IS NOT NULL AND exam_ts IS NOT NULL AND cardio IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, exam_ts ORDER BY row_pos DESC) = 1
), followed AS (
    SELECT age_bin, gender_label, min(exam_ts) FILTER (cardio >= 1) OVER patient AS onset,
        (coalesce(onset, max(exam_ts) OVER patient)::DATE - exam_ts::DATE)::INT AS days
    FROM exams WINDOW patient AS (PARTITION BY id)
    QUALIFY exam_ts = min(exam_ts) OVER patient AND cardio < 1
        AND age_bin || gender_label IS NOT NULL
), steps AS (
    SELECT age_bin, gender_label, step.days, count(*) AS n_at_risk,
        count(onset) FILTER (followed.days = step.days) AS n_onsets,
        count(*) FILTER (followed.days = step.days AND onset IS NULL) AS n_censored
    FROM (SELECT DISTINCT age_bin, gender_label, days FROM followed) AS step
    JOIN followed USING (age_bin, gender_label)
    WHERE followed.days >= step.days GROUP BY ALL
)
SELECT *, product(1 - n_onsets / n_at_risk)
    OVER (PARTITION BY age_bin, gender_label ORDER BY days) AS disease_free
FROM steps
