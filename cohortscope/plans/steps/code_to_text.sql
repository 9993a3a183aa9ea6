SELECT cat::BIGINT AS bp_category_encoded, n AS count, cat AS code FROM $bp_codes
