WITH cells AS (
    SELECT unnest(['age', 'gender', 'cholesterol', 'gluc', 'smoke', 'alco', 'active', 'cardio'])
            AS column_name,
        unnest([age, gender, cholesterol, gluc, $number, alco, active, cardio]) AS value, text
    FROM (SELECT *, smoke AS text FROM patient_records)
)
SELECT column_name,
    CASE WHEN column_name = 'smoke' AND text IS NOT NULL AND value IS NULL THEN 'unparsed'
         WHEN value IS NULL OR isnan(value) THEN 'missing'
         WHEN column_name = 'age' THEN if(value BETWEEN 0 AND 43799, 'ok', 'no_band')
         WHEN column_name = 'gender' THEN if(value IN (1, 2), 'ok', 'unmapped')
         WHEN column_name IN ('cholesterol', 'gluc') THEN if(value IN (1, 2, 3), 'ok', 'unmapped')
         WHEN value < 0 OR value > 1 THEN 'clipped'
         WHEN value NOT IN (0, 1) THEN 'fraction'
         ELSE 'ok' END AS outcome,
    count(*) AS n, count(*) / (SELECT count(*) FROM patient_records) AS share
FROM cells GROUP BY column_name, outcome
