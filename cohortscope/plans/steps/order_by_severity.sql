SELECT cat AS label, n AS count, position FROM $bp_labels
