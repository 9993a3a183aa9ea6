SELECT max(non_null + missing) AS n_rows, count(*)::INT AS n_columns FROM $profile
