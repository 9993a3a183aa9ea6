WITH rows AS $records,
grid AS (
    SELECT DISTINCT site_id, cohorts.* FROM rows JOIN $cohorts AS cohorts USING (gender_label)
    WHERE site_id IS NOT NULL
),
overall AS (SELECT age_bin, gender_label, avg(cardio) AS rate FROM rows GROUP BY ALL)
SELECT site_id, age_bin, gender_label, count(cardio) AS n_total,
    count(*) FILTER (cardio >= 1) AS n_status, coalesce(avg(cardio), 0) AS proportion,
    coalesce(any_value(rate), 0) AS overall_proportion
FROM grid LEFT JOIN rows USING (site_id, age_bin, gender_label)
LEFT JOIN overall USING (age_bin, gender_label)
GROUP BY site_id, age_bin, gender_label
