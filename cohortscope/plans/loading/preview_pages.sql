SELECT (index // 10)::INT AS page, (index % 10 + 1)::INT AS position, * EXCLUDE (index, received_ts)
FROM (SELECT *, row_number() OVER (ORDER BY row_pos) - 1 AS index FROM $prepared)
WHERE index < 200
