-- All age bands for each gender in the relation `rows`.
SELECT gender_label, unnest(range(1, 7))::INT AS position,
    unnest(['<30', '30–39', '40–49', '50–59', '60–69', '70+']) AS age_bin
FROM (SELECT DISTINCT gender_label FROM rows WHERE gender_label IS NOT NULL)
