SELECT chol_label, count(*) AS count, (row_number() OVER (ORDER BY cholesterol))::INT AS position
FROM $prepared WHERE chol_label IS NOT NULL GROUP BY cholesterol, chol_label
