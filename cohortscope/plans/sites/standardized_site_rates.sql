WITH rows AS (
    SELECT site_id, cardio, avg(cardio) OVER (PARTITION BY age_bin, gender_label) AS rate
    FROM $records WHERE cardio IS NOT NULL AND age_bin || gender_label IS NOT NULL
)
SELECT site_id, count(*) AS n_total, count(*) FILTER (cardio >= 1) AS observed,
    avg(cardio) AS crude_rate, sum(rate) AS expected, observed / nullif(expected, 0) AS ratio
FROM rows WHERE site_id IS NOT NULL GROUP BY site_id
