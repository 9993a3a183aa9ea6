WITH grid AS (
    SELECT line_status, unnest([1, 2, 3, 4, 5]) AS position,
        unnest([0, 5, 10, 25, 50]) AS low, unnest([5, 10, 25, 50, 100]) AS high
    FROM (SELECT DISTINCT l_linestatus AS line_status FROM lineitem WHERE l_linestatus IS NOT NULL)
)
SELECT position, low || '-' || high AS band, line_status, count(l_returnflag) AS n_total,
    count(*) FILTER (l_returnflag = 'R') AS n_sel,
    coalesce(n_sel / nullif(n_total, 0), 0) AS proportion
FROM grid
LEFT JOIN lineitem ON l_linestatus = line_status AND l_quantity >= low AND l_quantity < high
GROUP BY position, low, high, line_status
