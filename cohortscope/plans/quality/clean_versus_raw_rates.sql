WITH rows AS (SELECT *, NOT list_bool_or(broken) AS clean FROM $copies WHERE cardio IS NOT NULL)
SELECT age_bin, gender_label, coalesce(sum(n_copies), 0)::BIGINT AS n_raw,
    count(*) FILTER (clean) AS n_clean,
    coalesce(sum(n_copies * cardio) / sum(n_copies), 0) AS raw_rate,
    coalesce(avg(cardio) FILTER (clean), 0) AS clean_rate
FROM $cohorts LEFT JOIN rows USING (age_bin, gender_label) GROUP BY age_bin, gender_label
