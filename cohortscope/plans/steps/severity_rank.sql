SELECT bp_category_encoded, count(*) AS count, $severity AS rank
FROM $records WHERE bp_label IS NOT NULL GROUP BY ALL
