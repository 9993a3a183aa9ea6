SELECT * FROM (
    VALUES ('age_years', 0, 120), ('height', 120, 220), ('weight', 30, 200),
           ('ap_hi', 80, 250), ('ap_lo', 40, 150)
) AS limits(measure, low, high)
