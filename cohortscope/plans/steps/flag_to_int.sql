SELECT row_pos, trunc(COLUMNS(['smoke', 'alco', 'active', 'cardio']))::INT FROM $prepared
