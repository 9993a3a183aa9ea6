SELECT row_pos, ap_hi, ap_lo, coalesce(ap_hi < ap_lo, false) AS pressure_swapped
FROM patient_records
