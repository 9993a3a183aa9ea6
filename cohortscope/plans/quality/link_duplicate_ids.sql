WITH RECURSIVE
ids AS (SELECT id, count(*) AS n FROM patient_records WHERE id IS NOT NULL GROUP BY id),
links AS (
    SELECT DISTINCT id, min(id) OVER (PARTITION BY site_id, exam_ts, age, gender) AS other
    FROM patient_records
    WHERE id IS NOT NULL AND site_id IS NOT NULL AND exam_ts IS NOT NULL AND age IS NOT NULL
        AND gender IS NOT NULL
),
arcs AS (SELECT id, other FROM links UNION SELECT other, id FROM links),
reached AS (
    SELECT id, id AS origin FROM ids
    UNION SELECT other, origin FROM reached JOIN arcs USING (id) WHERE origin < other
)
SELECT id, person_id, count(*) OVER person AS n_ids, (sum(n) OVER person)::BIGINT AS n_records
FROM (SELECT id, min(origin) AS person_id FROM reached GROUP BY id) JOIN ids USING (id)
WINDOW person AS (PARTITION BY person_id)
