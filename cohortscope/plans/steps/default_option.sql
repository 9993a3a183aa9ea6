SELECT max(cat) FILTER (position = 1) AS value FROM $bp_labels
