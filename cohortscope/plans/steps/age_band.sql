SELECT row_pos, age, age_bin FROM $records
