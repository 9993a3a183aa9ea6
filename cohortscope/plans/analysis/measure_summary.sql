SELECT measure, gender_label, status_code, count(*) AS n, avg(value) AS mean,
    stddev_samp(value) AS stddev, min(value) AS minimum, quantile_cont(value, 0.25) AS q1,
    quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3, max(value) AS maximum
FROM $measures WHERE gender_label IS NOT NULL AND status_code IS NOT NULL GROUP BY ALL
