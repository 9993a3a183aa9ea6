WITH cells AS (
    SELECT row_pos, measure, value, coalesce(
        CASE WHEN age_bin || gender_label IS NOT NULL
             THEN median(value) OVER (PARTITION BY age_bin, gender_label, measure) END,
        median(value) OVER (PARTITION BY measure)) AS typical
    FROM (SELECT row_pos, age_bin, gender_label, unnest($patient_columns[4:7]) AS measure
          FROM $records)
    LEFT JOIN (SELECT row_pos, measure, value FROM $measures) USING (row_pos, measure)
), filled AS (
    SELECT row_pos,
        max(coalesce(value, typical)) FILTER (measure = 'height') AS new_height,
        max(coalesce(value, typical)) FILTER (measure = 'weight') AS new_weight,
        max(coalesce(value, typical)) FILTER (measure = 'ap_hi') AS high,
        max(coalesce(value, typical)) FILTER (measure = 'ap_lo') AS low,
        count(value) FILTER (measure = 'ap_hi') = 1 AS has_high,
        greatest(0, max(typical) FILTER (measure = 'ap_hi')
            - max(typical) FILTER (measure = 'ap_lo')) AS distance
    FROM cells GROUP BY row_pos
), paired AS (
    SELECT *, ap_hi < ap_lo AND ap_lo BETWEEN 80 AND 250 AND ap_hi BETWEEN 40 AND 150 AS swapped,
        CASE WHEN swapped THEN ap_lo
             WHEN high < low AND NOT has_high THEN least(low + distance, 250)
             ELSE high END AS new_high,
        CASE WHEN swapped THEN ap_hi
             WHEN high < low AND has_high THEN greatest(high - distance, 40)
             ELSE low END AS new_low
    FROM filled JOIN $prepared USING (row_pos)
)
SELECT row_pos, new_height AS height, new_weight AS weight, new_high AS ap_hi, new_low AS ap_lo,
    concat_ws(',',
        if(new_height IS DISTINCT FROM paired.height, 'height', NULL),
        if(new_weight IS DISTINCT FROM paired.weight, 'weight', NULL),
        if(new_high IS DISTINCT FROM paired.ap_hi, 'ap_hi', NULL),
        if(new_low IS DISTINCT FROM paired.ap_lo, 'ap_lo', NULL)) AS imputed
FROM paired
