WITH RECURSIVE steps AS (
    SELECT measure, gender_label, count(*) AS n, list(value) AS kept, 0 AS trims
    FROM $prepared UNPIVOT (value FOR measure IN (height, weight, ap_hi, ap_lo))
    WHERE isfinite(value) AND gender_label IS NOT NULL GROUP BY measure, gender_label
    UNION ALL
    SELECT measure, gender_label, n, [x FOR x IN kept IF abs(x - centre) <= reach] AS remaining,
        trims + 1
    FROM (SELECT *, list_avg(kept) AS centre, 4 * list_stddev_pop(kept) + 1e-6 AS reach FROM steps)
    WHERE len(remaining) < len(kept)
)
SELECT measure, gender_label, n, len(kept) AS n_kept, list_min(kept) AS low, list_max(kept) AS high,
    list_avg(kept) AS mean, trims AS rounds
FROM steps QUALIFY trims = max(trims) OVER (PARTITION BY measure, gender_label)
