WITH rows AS (
    SELECT id, n_copies, unnest(range(1, 1 + CASE
        WHEN gender_label IS NULL THEN 2 WHEN age_bin IS NULL THEN 3 WHEN cardio IS NULL THEN 4
        WHEN list_bool_or(broken) THEN 5 ELSE 6 END)) AS position
    FROM $copies
), stages AS (
    SELECT position::INT AS position,
        ['all', 'distinct', 'gender', 'age', 'label', 'plausible'][position] AS stage,
        coalesce(if(position = 1, sum(n_copies), count(n_copies)), 0)::BIGINT AS n_rows,
        count(DISTINCT id) AS n_patients
    FROM range(1, 7) AS numbers(position) LEFT JOIN rows USING (position) GROUP BY position
)
SELECT *, coalesce(lag(n_rows) OVER (ORDER BY position) - n_rows, 0) AS n_removed FROM stages
