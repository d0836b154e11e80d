"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), worded AS MATERIALIZED (
    SELECT kind, id, row_number() OVER () AS row_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), placed AS MATERIALIZED (
    SELECT *, string_agg(word || ' ', '') OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS phrase
    FROM (
        SELECT kind, id, row_no, len(words) AS n_words, unnest(words) AS word,
            unnest(range(len(words))) AS place
        FROM worded
    )
), found AS (
    SELECT d.row_no, d.place, i.id, 10 AS width FROM placed d JOIN placed i USING (phrase)
    WHERE d.kind = 'document' AND i.kind = 'item' AND i.place + 10 <= i.n_words
    UNION ALL
    SELECT d.row_no, d.place, i.id, i.n_words FROM placed d JOIN placed i USING (word)
    WHERE d.kind = 'document' AND i.kind = 'item' AND i.place = 0 AND i.n_words < 10
        AND starts_with(d.phrase, i.phrase)
), hit_words AS (
    SELECT row_no, id::VARCHAR AS item_id, unnest(range(place, place + width)) AS place FROM found
), hits AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hit_words GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (row_no)
WHERE kind = 'document'
"""

DOCUMENT_SHARD_ASSIGNMENTS = """
WITH sized AS (
    SELECT doc_id, coalesce(strlen(text), 0) + 1 AS size FROM documents
), sharded AS (
    SELECT *, (2 * sum(size) OVER (ORDER BY doc_id) - size) * 8 // (2 * sum(size) OVER ()) AS shard
    FROM sized
)
SELECT doc_id, size, shard::INTEGER AS shard,
    row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot
FROM sharded
"""
