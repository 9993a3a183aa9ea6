WITH rows AS (
    SELECT row_pos, $severity AS label_rank,
        CASE WHEN ap_hi > 180 OR ap_lo > 120 THEN 4 WHEN ap_hi >= 140 OR ap_lo >= 90 THEN 3
             WHEN ap_hi >= 130 OR ap_lo >= 80 THEN 2 WHEN ap_hi >= 120 THEN 1 ELSE 0 END
            AS measured_rank
    FROM $records
    WHERE bp_label IS NOT NULL AND ap_hi BETWEEN 80 AND 250 AND ap_lo BETWEEN 40 AND 150
        AND ap_hi >= ap_lo
), grid AS (
    SELECT range::INT AS measured_rank, unnest([0, 1, 2, 3, 4, 99]) AS label_rank FROM range(5)
)
SELECT measured_rank, label_rank, count(row_pos) AS count,
    coalesce(count / nullif(sum(count) OVER (PARTITION BY measured_rank), 0), 0) AS perc
FROM grid LEFT JOIN rows USING (measured_rank, label_rank)
GROUP BY measured_rank, label_rank
