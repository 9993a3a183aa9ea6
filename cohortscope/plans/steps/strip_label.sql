SELECT bp_category_encoded, count(*) AS count, bp_label AS label
FROM $records WHERE bp_label IS NOT NULL GROUP BY ALL
