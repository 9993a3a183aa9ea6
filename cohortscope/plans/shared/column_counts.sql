-- The profile of the relation `source`.
WITH cleaned AS (
    SELECT if(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan', NULL, COLUMNS(*))
    FROM source
), counts AS (
    SELECT {n: count(*), present: count(COLUMNS(*)), kinds: count(DISTINCT COLUMNS(*))} FROM cleaned
)
SELECT (row_number() OVER ())::INT AS position, column_name, found.n AS n_rows,
    (count(*) OVER ())::INT AS n_columns, found.n - found.present AS missing,
    found.kinds AS n_distinct
FROM counts UNPIVOT (found FOR column_name IN (COLUMNS(*)))
