"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

BENCHMARK_LEAKS = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)),
items AS (SELECT id, words, least(len(words), 10) AS n FROM texts WHERE is_item AND len(words) > 0),
item_windows AS (
    SELECT DISTINCT id, n, array_to_string(words[i:i + n - 1], ' ') AS passage
    FROM (SELECT *, unnest(range(1, len(words) - n + 2)) AS i FROM items)),
document_windows AS (
    SELECT id, n, unnest(range(1, len(words) - n + 2)) AS i,
        unnest([array_to_string(words[j:j + n - 1], ' ') FOR j IN range(1, len(words) - n + 2)])
            AS passage
    FROM texts, (SELECT DISTINCT n FROM items) WHERE NOT is_item),
hits AS (
    SELECT id, count(DISTINCT position) AS n_hit,
        list_sort(list_distinct(list(item))) AS item_ids
    FROM (SELECT d.id, w.id::VARCHAR AS item, unnest(range(d.i, d.i + d.n)) AS position
          FROM document_windows d JOIN item_windows w USING (passage))
    GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
"""

SOURCE_DIVERGENCES = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
uses AS (
    SELECT id, lang, source,
        unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts),
kept AS (SELECT lang, term, count(*) AS n FROM uses GROUP BY ALL HAVING count(DISTINCT id) >= 30),
languages AS (
    SELECT lang, term, 1 + 1000000000 * (n + 5) // sum(n + 5) OVER (PARTITION BY lang) AS q
    FROM kept),
sources AS (SELECT DISTINCT lang, source FROM texts),
counts AS (SELECT lang, source, term, count(*) AS n FROM uses GROUP BY ALL),
weights AS (
    SELECT lang, source, term, n, q, 1 + 1000000000 * (coalesce(n, 0) + 5)
        // sum(coalesce(n, 0) + 5) OVER (PARTITION BY lang, source) AS p
    FROM sources JOIN languages USING (lang) LEFT JOIN counts USING (lang, source, term)),
distances AS (
    SELECT lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
    FROM weights a JOIN weights b USING (lang, term) GROUP BY ALL),
items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources JOIN sources AS others(lang, item) USING (lang)
    LEFT JOIN distances USING (lang, source, item)
    WHERE item != source
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM weights WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 50
"""
