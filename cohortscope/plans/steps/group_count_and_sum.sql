SELECT age_bin, gender_label, count(cardio) AS n_total, count(*) FILTER (cardio >= 1) AS n_sel
FROM $coded WHERE age_bin IS NOT NULL AND gender_label IS NOT NULL GROUP BY ALL
