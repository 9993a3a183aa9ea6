-- What the relation `rows` says about each patient and field.
SELECT id, field,
    CASE count(DISTINCT answer) WHEN 0 THEN 'unknown' WHEN 1 THEN max(answer) ELSE 'mixed' END
        AS verdict
FROM (
    SELECT id, unnest(['gender', 'smoke', 'alco', 'active', 'cardio']) AS field,
        unnest([gender_label] || [
            CASE WHEN flag >= 1 THEN 'yes' WHEN flag < 1 THEN 'no' END
            FOR flag IN [smoke, alco, active, cardio]]) AS answer
    FROM rows WHERE id IS NOT NULL
) GROUP BY id, field
