WITH cells AS (
    SELECT row_pos, measure, value, low, high,
        CASE WHEN swapped AND measure = 'ap_hi' THEN diastolic
             WHEN swapped AND measure = 'ap_lo' THEN systolic END AS other
    FROM (
        SELECT *, ap_hi AS systolic, ap_lo AS diastolic,
            ap_hi < ap_lo AND ap_lo BETWEEN 80 AND 250 AND ap_hi BETWEEN 40 AND 150 AS swapped
        FROM $prepared
    ) UNPIVOT (value FOR measure IN (height, weight, ap_hi, ap_lo))
    JOIN $limits USING (measure)
), tried AS (
    SELECT *, [
        attempt FOR attempt IN CASE measure
            WHEN 'height' THEN [('millimetres', value / 10),
                                ('first digit lost', if(value < 100, value + 100, NULL))]
            WHEN 'weight' THEN [('decimal point lost', value / 10)]
            ELSE [('swapped', other), ('minus sign', -value), ('last digit lost', value * 10),
                  ('digit too many', value / 10), ('two digits too many', value / 100)] END
        IF attempt[2] BETWEEN low AND high
    ][1] AS repair
    FROM (SELECT *, other IS NOT NULL OR value NOT BETWEEN low AND high AS faulty FROM cells)
), checked AS (
    SELECT *, measure IN ('ap_hi', 'ap_lo')
        AND max(if(faulty, repair[2], value)) FILTER (measure = 'ap_hi') OVER record
            < max(if(faulty, repair[2], value)) FILTER (measure = 'ap_lo') OVER record AS crossed
    FROM tried WINDOW record AS (PARTITION BY row_pos)
)
SELECT row_pos, measure, value, coalesce(if(crossed, NULL, repair[1]), 'unexplained') AS fault,
    if(crossed, NULL, repair[2]) AS suggested
FROM checked WHERE faulty
