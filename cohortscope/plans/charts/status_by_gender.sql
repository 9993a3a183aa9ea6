WITH rows AS (SELECT {metric: metric, code: status_code} AS cat, gender_label FROM $flags),
categories AS (SELECT 0 AS position, {metric: metric, code: unnest([1, 0])} AS cat FROM $metrics),
cells AS (
    SELECT *, coalesce((2000 * count + total_cat) // nullif(2 * total_cat, 0), 0) AS tenths
    FROM $by_gender
)
SELECT cat.metric, gender_label, status_code, status, count, total_cat AS total_status, perc,
    'Total: ' || total_cat AS total_label,
    printf('%d.%d%%', tenths // 10, tenths % 10) AS perc_label
FROM cells JOIN $statuses ON status_code = cat.code
