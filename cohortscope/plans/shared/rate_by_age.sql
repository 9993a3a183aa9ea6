-- The rate of each `value` among the `counted` rows of the relation `rows`.
WITH grid AS (
    SELECT *, unnest((SELECT list(DISTINCT value) FROM rows WHERE value IS NOT NULL)) AS chosen
    FROM $seen_cohorts
)
SELECT chosen AS value, position, age_bin, gender_label,
    count(*) FILTER (counted) AS n_total, count(*) FILTER (rows.value = chosen) AS n_sel,
    coalesce(n_sel / nullif(n_total, 0), 0) AS proportion
FROM grid LEFT JOIN rows USING (age_bin, gender_label)
GROUP BY chosen, position, age_bin, gender_label
