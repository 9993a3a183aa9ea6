SELECT gluc_label, sum(count)::BIGINT AS total FROM $glucose_counts GROUP BY gluc_label
