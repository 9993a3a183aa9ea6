WITH cells AS (
    SELECT row_pos, age_bin, gender_label, measure, value
    FROM $records UNPIVOT (value FOR measure IN (height, weight, ap_hi, ap_lo))
    WHERE isfinite(value)
), quartiles AS (
    SELECT age_bin, gender_label, measure,
        quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
    FROM cells GROUP BY ALL
)
SELECT row_pos, measure, value, if(value < q1, 'low', 'high') AS side, q1, q3
FROM cells JOIN quartiles USING (age_bin, gender_label, measure)
WHERE value < q1 - 3 * (q3 - q1) - 1e-6 OR value > q3 + 3 * (q3 - q1) + 1e-6
