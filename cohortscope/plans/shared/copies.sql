-- The first of each group of copies, prepared, with the size of the group.
WITH content AS (SELECT * EXCLUDE (received_ts) FROM $records)
SELECT * EXCLUDE (row_pos), min(row_pos) AS first_pos, count(*) AS n_copies
FROM content GROUP BY ALL
