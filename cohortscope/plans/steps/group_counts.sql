SELECT * FROM $glucose_counts
