SELECT cat AS code, n AS count, position FROM $bp_codes
