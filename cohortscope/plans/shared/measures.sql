-- One row per record and plausible measure.
SELECT row_pos, gender_label, (cardio >= 1)::INT AS status_code, measure, value, low, high
FROM $records UNPIVOT (value FOR measure IN (age_years, height, weight, ap_hi, ap_lo))
JOIN $limits USING (measure)
WHERE value BETWEEN low AND high AND NOT (measure = 'age_years' AND value = high)
