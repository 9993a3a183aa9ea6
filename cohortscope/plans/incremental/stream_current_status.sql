WITH categories AS (SELECT 0 AS position, status_code AS cat FROM $statuses), rows AS (
    SELECT (cardio >= 1)::INT AS cat,
        CASE gender WHEN 1 THEN 'Feminino' WHEN 2 THEN 'Masculino' END AS gender_label
    FROM $winning_updates WHERE op = 'upsert'
)
SELECT gender_label, cat AS status_code, count, total_cat AS total_status, perc FROM $by_gender
