WITH codes AS (
    SELECT bp_code, count(*) AS n, (2000 * count(*) FILTER (gender = 1) + n) // (2 * n) AS tenths
    FROM $coded WHERE bp_code IS NOT NULL GROUP BY bp_code
)
SELECT 'Código ' || bp_code AS code_label, 'Total: ' || n AS total_label,
    printf('%d.%d%%', tenths // 10, tenths % 10) AS women_label
FROM codes
