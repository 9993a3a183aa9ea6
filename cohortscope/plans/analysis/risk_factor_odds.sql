WITH strata AS (
    SELECT factor, count(*) AS n,
        count(*) FILTER (exposed AND is_case) AS a,
        count(*) FILTER (exposed AND NOT is_case) AS b,
        count(*) FILTER (NOT exposed AND is_case) AS c,
        count(*) FILTER (NOT exposed AND NOT is_case) AS d
    FROM $factors UNPIVOT (exposed FOR factor IN (smoke, alco, inactive, high_chol, high_gluc))
    WHERE is_case IS NOT NULL AND age_bin || gender_label IS NOT NULL
    GROUP BY factor, age_bin, gender_label
)
SELECT factor,
    coalesce(sum(a), 0)::BIGINT AS exposed_cases, coalesce(sum(b), 0)::BIGINT AS exposed_controls,
    coalesce(sum(c), 0)::BIGINT AS unexposed_cases,
    coalesce(sum(d), 0)::BIGINT AS unexposed_controls,
    sum(a) * sum(c + d) / nullif(sum(a + b) * sum(c), 0) AS risk_ratio,
    sum(a) * sum(d) / nullif(sum(b) * sum(c), 0) AS odds_ratio,
    sum(a * d / n) / nullif(sum(b * c / n), 0) AS adjusted_odds_ratio
FROM (SELECT unnest(['smoke', 'alco', 'inactive', 'high_chol', 'high_gluc']) AS factor)
LEFT JOIN strata USING (factor) GROUP BY factor
