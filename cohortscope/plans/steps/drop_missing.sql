SELECT row_pos, height, weight, ap_hi, ap_lo FROM patient_records
WHERE height IS NOT NULL AND NOT isnan(weight) AND ap_hi IS NOT NULL AND ap_lo IS NOT NULL
