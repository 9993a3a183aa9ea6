SELECT upload_id, count(DISTINCT number) AS n_bad_codes, min(number) AS first_bad_code
FROM $upload_classes WHERE has_codes AND bad_code GROUP BY upload_id
