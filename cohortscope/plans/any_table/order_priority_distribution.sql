WITH rows AS (
    SELECT regexp_replace(o_orderpriority, $padding, '', 'g') AS cat, o_orderstatus AS order_status
    FROM orders WHERE o_orderpriority IS NOT NULL
), categories AS (
    SELECT cat, (row_number() OVER (ORDER BY cat))::INT AS position FROM rows GROUP BY cat
)
SELECT position, cat, order_status, count(rows.cat) AS count,
    (sum(count) OVER (PARTITION BY cat))::BIGINT AS total_cat,
    coalesce(count / nullif(total_cat, 0), 0) AS perc
FROM (SELECT *, unnest(['F', 'O', 'P']) AS order_status FROM categories)
LEFT JOIN rows USING (cat, order_status)
GROUP BY position, cat, order_status
