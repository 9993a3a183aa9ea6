WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct([
        words[start] || ' ' || concat_ws(' ', words[start + 1], words[start + 2])
        FOR start IN range(1, greatest(len(words) - 2, sign(len(words))) + 1)]) AS shingles
    FROM split
), entries AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT own.doc_id, other.doc_id AS partner
    FROM entries AS own JOIN entries AS other USING (shingle) WHERE own.doc_id <> other.doc_id
    GROUP BY own.doc_id, other.doc_id, own.size, other.size
    HAVING 100 * count(*) >= 90 * (own.size + other.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS origin FROM sets
    UNION SELECT partner, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, len(shingles) AS n_shingles,
    (SELECT min(origin) FROM reached WHERE reached.doc_id = sets.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
FROM sets
