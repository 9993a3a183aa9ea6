SELECT position, 'Código ' || cat AS label, cat AS value, position = 1 AS is_default FROM $bp_codes
