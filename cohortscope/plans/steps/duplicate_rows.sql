SELECT coalesce(sum(n_copies - 1), 0)::BIGINT AS duplicate_rows FROM $copies
