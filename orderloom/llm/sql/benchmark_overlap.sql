WITH texts AS (
    SELECT doc_id, NULL AS item_id, text, true AS is_document FROM documents
    UNION ALL
    SELECT NULL, item_id, text, false FROM benchmark
), split AS (
    SELECT doc_id, item_id, is_document,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sized AS (
    SELECT *, least(len(words), 10) AS n FROM split WHERE NOT is_document AND len(words) > 0
    UNION ALL
    SELECT *
    FROM split, (SELECT DISTINCT least(len(words), 10) AS n FROM split WHERE NOT is_document)
    WHERE is_document AND n > 0
), windows AS (
    SELECT doc_id, item_id, is_document, n,
           unnest(range(1, len(words) - n + 2)) AS start,
           unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)])
               AS wording
    FROM sized
), hit_words AS (
    SELECT d.doc_id, b.item_id::VARCHAR AS item, unnest(range(d.start, d.start + d.n)) AS word_no
    FROM windows d JOIN windows b USING (wording)
    WHERE d.is_document AND NOT b.is_document
)
SELECT doc_id, n_words,
       count(DISTINCT word_no) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(word_no) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM split WHERE is_document)
LEFT JOIN hit_words USING (doc_id)
GROUP BY doc_id, n_words
