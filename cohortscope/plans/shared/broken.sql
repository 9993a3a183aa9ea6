-- For each plausibility check, whether the row breaks it.
[coalesce(ap_hi < ap_lo, false),
 coalesce(ap_hi NOT BETWEEN 80 AND 250, false),
 coalesce(ap_lo NOT BETWEEN 40 AND 150, false),
 coalesce(height NOT BETWEEN 120 AND 220, false),
 coalesce(weight NOT BETWEEN 30 AND 200 AND NOT isnan(weight), false)]
