WITH cells AS (
    SELECT metric, age_bin,
        count(*) FILTER (gender_label = 'Feminino') AS n_female,
        count(*) FILTER (gender_label = 'Masculino') AS n_male,
        avg(status_code) FILTER (gender_label = 'Feminino') AS f,
        avg(status_code) FILTER (gender_label = 'Masculino') AS m
    FROM (SELECT *, unnest(['smoke', 'alco', 'active', 'cardio']) AS metric FROM $bands)
    LEFT JOIN $flags USING (metric, age_bin) GROUP BY metric, age_bin
)
SELECT metric, age_bin, n_female, n_male, m - f AS gap,
    sqrt(f * (1 - f) / n_female + m * (1 - m) / n_male) AS std_error,
    gap - 1.96 * std_error AS ci_low, gap + 1.96 * std_error AS ci_high
FROM cells
