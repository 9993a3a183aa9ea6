WITH ranked AS (
    SELECT measure, value, status_code,
        sum(status_code) OVER whole AS n_cases, sum(1 - status_code) OVER whole AS n_controls,
        (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
        sum(status_code) OVER falling AS found,
        n_controls - sum(1 - status_code) OVER falling AS cleared
    FROM $measures WHERE status_code IS NOT NULL
    WINDOW whole AS (PARTITION BY measure), rising AS (PARTITION BY measure ORDER BY value),
        falling AS (PARTITION BY measure ORDER BY value DESC)
)
SELECT measure, n_cases::BIGINT AS n_cases, n_controls::BIGINT AS n_controls,
    (sum(mid_rank * status_code) OVER (PARTITION BY measure) - n_cases * (n_cases + 1) / 2)
        / (n_cases * n_controls) AS auc,
    value AS cutoff, found / n_cases AS sensitivity, cleared / n_controls AS specificity
FROM ranked WHERE n_cases > 0 AND n_controls > 0
QUALIFY row_number() OVER (
    PARTITION BY measure ORDER BY found * n_controls + cleared * n_cases DESC, value) = 1
