-- The duplicates of the relation `audited` and of its column `key`.
SELECT count(*) AS n_rows, count(*) - count(DISTINCT audited) AS duplicate_rows,
    count(*) - count(DISTINCT key) AS duplicate_keys,
    (SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM audited GROUP BY key))
        AS largest_group
FROM audited
