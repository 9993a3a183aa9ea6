SELECT first_pos AS row_pos, id, n_copies FROM $copies
