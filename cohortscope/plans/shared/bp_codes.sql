SELECT (row_number() OVER (ORDER BY bp_category_encoded))::INT AS position, bp_code AS cat,
    count(*) AS n
FROM $coded WHERE bp_code IS NOT NULL GROUP BY bp_category_encoded, bp_code
