SELECT file AS upload_id, text, number,
    number <> floor(number) OR abs(number) >= 1e15 AS bad_code,
    bool_and(number IS NOT NULL) OVER (PARTITION BY file) AS has_codes
FROM $upload_cells WHERE name = 'bp_category_encoded' AND text IS NOT NULL
