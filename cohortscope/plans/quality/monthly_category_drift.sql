WITH counts AS (
    SELECT exam_month, column_name, [value] AS category, count(*) AS n
    FROM (
        SELECT date_trunc('month', exam_ts)::DATE AS exam_month,
            unnest(['gender', 'cholesterol', 'gluc', 'smoke', 'active', 'cardio',
                    'bp_category_encoded']) AS column_name,
            unnest([gender::VARCHAR, cholesterol::VARCHAR, gluc::VARCHAR, smoke, active::VARCHAR,
                    cardio::VARCHAR, bp_category_encoded]) AS value
        FROM patient_records WHERE exam_ts IS NOT NULL
    ) GROUP BY ALL
), dense AS (
    SELECT months.exam_month, column_name,
        coalesce(sum(n) FILTER (counts.exam_month = months.exam_month), 0) AS now,
        coalesce(sum(n) FILTER (counts.exam_month < months.exam_month), 0) AS earlier
    FROM (SELECT DISTINCT exam_month, column_name FROM counts) AS months
    JOIN counts USING (column_name)
    GROUP BY months.exam_month, column_name, category
), sized AS (
    SELECT *, sum(now) OVER cell AS n_rows, sum(earlier) OVER cell AS n_baseline
    FROM dense WINDOW cell AS (PARTITION BY exam_month, column_name)
)
SELECT exam_month, column_name, n_rows::BIGINT AS n_rows, n_baseline::BIGINT AS n_baseline,
    sum(abs(now / n_rows - earlier / nullif(n_baseline, 0))) / 2 AS distance,
    count(*) FILTER (now > 0 AND earlier = 0) AS n_new
FROM sized GROUP BY exam_month, column_name, n_rows, n_baseline
