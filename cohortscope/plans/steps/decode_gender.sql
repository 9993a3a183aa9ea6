SELECT row_pos, gender, gender_label FROM $prepared
