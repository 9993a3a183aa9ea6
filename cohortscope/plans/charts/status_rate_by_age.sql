WITH rows AS $records,
grid AS (SELECT *, unnest(['smoke', 'alco', 'active', 'cardio']) AS metric FROM $seen_cohorts)
SELECT metric, names.status_code, position, age_bin, gender_label,
    count(flags.status_code) AS n_total,
    count(*) FILTER (flags.status_code = names.status_code) AS n_status,
    coalesce(n_status / nullif(n_total, 0), 0) AS proportion, cohort
FROM grid JOIN $cohort_names AS names USING (metric)
LEFT JOIN $flags AS flags USING (metric, age_bin, gender_label)
GROUP BY metric, names.status_code, position, age_bin, gender_label, cohort
