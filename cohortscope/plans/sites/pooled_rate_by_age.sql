WITH pooled AS (
    SELECT unnest(['patient_records', 'all']) AS origin, id, age_bin, gender_label,
        smoke, alco, active, cardio FROM $records
    UNION ALL SELECT unnest(['coded_records', 'all']), id, age_bin, gender_label,
        smoke, alco, active, cardio FROM $coded
    UNION ALL SELECT unnest(['survey_records', 'all']), * FROM $questionnaire
), flags AS (
    SELECT * FROM pooled UNPIVOT (flag FOR metric IN (smoke, alco, active, cardio))
), grid AS (
    SELECT *, unnest(['patient_records', 'coded_records', 'survey_records', 'all']) AS origin
    FROM (SELECT *, unnest(['smoke', 'alco', 'active', 'cardio']) AS metric FROM $cohorts)
)
SELECT origin AS source, metric, age_bin, gender_label, count(flag) AS n_total,
    count(*) FILTER (flag >= 1) AS n_status,
    coalesce(n_status / nullif(n_total, 0), 0) AS proportion
FROM grid LEFT JOIN flags USING (origin, metric, age_bin, gender_label)
GROUP BY origin, metric, age_bin, gender_label
