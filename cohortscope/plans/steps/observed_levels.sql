SELECT gluc_label, (row_number() OVER (ORDER BY gluc))::INT AS position
FROM $coded WHERE gluc_label IS NOT NULL GROUP BY gluc, gluc_label
