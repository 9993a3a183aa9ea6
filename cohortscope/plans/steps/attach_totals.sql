SELECT *, (sum(count) OVER (PARTITION BY gluc_label))::BIGINT AS total FROM $glucose_counts
