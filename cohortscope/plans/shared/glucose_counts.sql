SELECT gluc_label, gender_label, count(*) AS count FROM $coded
WHERE gluc_label IS NOT NULL AND gender_label IS NOT NULL GROUP BY ALL
