WITH rows AS (
    SELECT gender_label, cardio, round(10000 * weight / height ** 2, 6) AS bmi,
        1 + (bmi >= 18.5)::INT + (bmi >= 25)::INT + (bmi >= 30)::INT AS position
    FROM $records
    WHERE height BETWEEN 120 AND 220 AND weight BETWEEN 30 AND 200 AND cardio IS NOT NULL
)
SELECT position, ['underweight', 'normal', 'overweight', 'obese'][position] AS bmi_class,
    gender_label, count(cardio) AS n_total, count(*) FILTER (cardio >= 1) AS n_status,
    coalesce(avg(cardio), 0) AS proportion, avg(bmi) AS mean_bmi
FROM (SELECT *, unnest([1, 2, 3, 4]) AS position FROM $genders)
LEFT JOIN rows USING (position, gender_label)
GROUP BY position, gender_label
