SELECT position, column_name, missing FROM $profile
