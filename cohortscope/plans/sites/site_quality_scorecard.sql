WITH cards AS (
    SELECT site_id, any_value(site_name) AS site_name, any_value(district) AS district,
        count(row_pos) AS n_records, count(row_pos) FILTER ($incomplete) AS n_incomplete,
        count(row_pos) - count(DISTINCT [id]) FILTER (row_pos IS NOT NULL) AS duplicate_ids,
        count(*) FILTER (list_bool_or($broken)) AS n_invalid,
        coalesce(n_invalid / nullif(n_records, 0), 0) AS invalid_share
    FROM sites FULL JOIN patient_records USING (site_id) WHERE site_id IS NOT NULL GROUP BY site_id
)
SELECT *, (rank() OVER (PARTITION BY district ORDER BY invalid_share DESC))::INT AS district_rank
FROM cards
