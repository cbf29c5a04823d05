WITH texts AS (
    SELECT is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), words AS (
    SELECT is_item, id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM texts
), onwards AS (
    SELECT *, list(word) OVER (PARTITION BY is_item, id ORDER BY place
                               ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS passage
    FROM words
), hits AS (
    SELECT d.id, CAST(i.id AS VARCHAR) AS item_id,
           unnest(range(d.place, d.place + len(i.passage))) AS place
    FROM onwards d
    JOIN onwards i ON d.word = i.word AND d.passage[1:len(i.passage)] = i.passage
    WHERE i.is_item AND NOT d.is_item AND len(i.passage) = least(13, i.n_words)
), found AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN found USING (id)
WHERE NOT is_item
