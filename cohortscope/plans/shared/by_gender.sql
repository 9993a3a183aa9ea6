-- The relation `rows` counted over `categories` and both genders.
SELECT position::INT AS position, cat, gender_label, count(rows.cat) AS count,
    (sum(count(rows.cat)) OVER (PARTITION BY cat))::BIGINT AS total_cat,
    coalesce(count(rows.cat) / nullif(total_cat, 0), 0) AS perc
FROM (SELECT *, unnest(['Feminino', 'Masculino']) AS gender_label FROM categories)
LEFT JOIN rows USING (cat, gender_label)
GROUP BY position, cat, gender_label
