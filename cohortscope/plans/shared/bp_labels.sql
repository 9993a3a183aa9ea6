SELECT (row_number() OVER (ORDER BY $severity, bp_label))::INT AS position, bp_label AS cat,
    count(*) AS n
FROM $records WHERE bp_label IS NOT NULL GROUP BY bp_label
