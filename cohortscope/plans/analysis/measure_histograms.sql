WITH bins AS (SELECT measure, unnest(range(low, high, 5))::INT AS bin_start FROM $limits),
rows AS (SELECT *, least(floor(value / 5) * 5, high - 5)::INT AS bin_start FROM $measures)
SELECT measure, status_code, bin_start, count(value) AS count,
    coalesce(count / nullif(sum(count) OVER (PARTITION BY measure, status_code), 0), 0) AS perc
FROM (SELECT *, unnest([1, 0]) AS status_code FROM bins)
LEFT JOIN rows USING (measure, status_code, bin_start)
GROUP BY measure, status_code, bin_start
