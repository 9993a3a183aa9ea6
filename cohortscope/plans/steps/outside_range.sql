SELECT row_pos, broken[4] AS bad_height, broken[5] AS bad_weight, broken[2] AS bad_ap_hi,
    broken[3] AS bad_ap_lo
FROM $records
