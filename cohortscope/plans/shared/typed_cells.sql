-- The relation `cells` as typed patient records.
SELECT file, record_no,
    max(whole) FILTER (name = 'id') AS id,
    max(whole) FILTER (name = 'age') AS age,
    max(TRY_CAST(whole AS INT)) FILTER (name = 'gender') AS gender,
    max(whole) FILTER (name = 'height') AS height,
    max(number) FILTER (name = 'weight') AS weight,
    max(whole) FILTER (name = 'ap_hi') AS ap_hi,
    max(whole) FILTER (name = 'ap_lo') AS ap_lo,
    max(TRY_CAST(whole AS INT)) FILTER (name = 'cholesterol') AS cholesterol,
    max(TRY_CAST(whole AS INT)) FILTER (name = 'gluc') AS gluc,
    max(number) FILTER (name = 'smoke') AS smoke,
    max(number) FILTER (name = 'alco') AS alco,
    max(number) FILTER (name = 'active') AS active,
    max(number) FILTER (name = 'cardio') AS cardio,
    max(text) FILTER (name = 'bp_category_encoded') AS bp_category_encoded
FROM cells GROUP BY file, record_no
