WITH rows AS (
    SELECT is_case::INT AS is_case, smoke::INT + 2 * alco::INT + 4 * inactive::INT
        + 8 * high_chol::INT + 16 * high_gluc::INT AS has
    FROM $factors WHERE is_case IS NOT NULL AND has IS NOT NULL
)
SELECT array_to_string(list_where(['smoke', 'alco', 'inactive', 'high_chol', 'high_gluc'],
        [wanted & place > 0 FOR place IN [1, 2, 4, 8, 16]]), '+') AS factors,
    bit_count(wanted)::INT AS n_factors, count(*) AS n_rows, sum(is_case)::BIGINT AS n_cases,
    count(*) / (SELECT count(*) FROM rows) AS support, avg(is_case) AS case_rate,
    avg(is_case) / (SELECT nullif(avg(is_case), 0) FROM rows) AS lift
FROM (SELECT *, unnest(range(1, 32)) AS wanted FROM rows) WHERE has & wanted = wanted
GROUP BY wanted
