WITH split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents
          UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text FROM benchmark)
), windows AS (
    SELECT item_id, size,
        unnest([words[start:start + size - 1] FOR start IN range(1, len(words) - size + 2)]) AS run
    FROM (SELECT *, least(13, len(words)) AS size FROM split WHERE doc_id IS NULL) WHERE size > 0
), runs AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS first_word,
        unnest([words[start:start + size - 1] FOR start IN range(1, len(words) - size + 2)]) AS run
    FROM split JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_places, count(DISTINCT item_id) AS n_ids,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS ids
    FROM (SELECT doc_id, item_id, unnest(range(first_word, first_word + size)) AS place
          FROM runs JOIN windows USING (run))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_places, 0) AS n_hit, coalesce(n_ids, 0) AS n_items,
    sha256(coalesce(ids, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
