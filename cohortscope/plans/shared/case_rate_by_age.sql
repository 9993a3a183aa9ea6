-- The rate of `status_code` 1 in the relation `rows`.
SELECT position, age_bin, gender_label, count(status_code) AS n_total,
    count(*) FILTER (status_code = 1) AS n_status,
    coalesce(n_status / nullif(n_total, 0), 0) AS proportion
FROM $seen_cohorts LEFT JOIN rows USING (age_bin, gender_label)
GROUP BY position, age_bin, gender_label
