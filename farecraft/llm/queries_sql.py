"""Brute-force DuckDB implementations of the corpus queries that can be expressed in SQL."""

_WORD = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"
_ASCII_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def _phrases_sql(table: str, size: int) -> str:
    """Build a subquery of each word's position and the phrase of up to ``size`` words it starts."""
    return f"""(
    SELECT n, place, total, list(word) OVER (
        PARTITION BY n ORDER BY place ROWS BETWEEN CURRENT ROW AND {size - 1} FOLLOWING
    ) AS phrase
    FROM (
        SELECT n, len(words) AS total, unnest(words) AS word, unnest(range(len(words))) + 1 AS place
        FROM {table}
    ))"""


EXACT_DEDUP = """
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       row_number() OVER (same_text ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""

JACCARD_JOIN = f"""
WITH RECURSIVE docs AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY doc_id NULLS LAST) AS n, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(lower(coalesce(text, '')), {_WORD}) AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT n, array_to_string(phrase, ' ') AS shingle
    FROM {_phrases_sql("docs", 5)} WHERE len(phrase) = least(total, 5)
), sized AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY n) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT a.n, b.n AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.n, b.n, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
    UNION
    SELECT a.n, b.n FROM docs a JOIN docs b USING (body)
), reached AS (
    SELECT n, other FROM links
    UNION
    SELECT reached.n, links.other FROM reached JOIN links ON links.n = reached.other
), classes AS (
    SELECT n, min(other) AS first, count(*) AS class_size FROM reached GROUP BY n
)
SELECT docs.doc_id, firsts.doc_id AS class_id,
       (SELECT count(*) - 1 FROM links WHERE links.n = docs.n) AS n_links,
       class_size, docs.n = classes.first AS kept
FROM docs JOIN classes USING (n) JOIN docs firsts ON firsts.n = classes.first
"""

DECONTAMINATION = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS n, doc_id, regexp_extract_all({_ASCII_LOWER}, {_WORD}) AS words
    FROM documents
), items AS MATERIALIZED (
    SELECT row_number() OVER () AS n, coalesce(item_id::VARCHAR, '') AS item,
           regexp_extract_all({_ASCII_LOWER}, {_WORD}) AS words
    FROM benchmark
), windows AS MATERIALIZED (
    SELECT item, phrase, len(phrase) AS size
    FROM {_phrases_sql("items", 10)} JOIN items USING (n) WHERE len(phrase) = least(total, 10)
), phrases AS (
    SELECT n, place, phrase[:size] AS phrase
    FROM {_phrases_sql("docs", 10)}, (SELECT DISTINCT size FROM windows)
), hits AS MATERIALIZED (
    SELECT n, item, unnest(range(place, place + size)) AS word
    FROM phrases JOIN windows USING (phrase)
), totals AS (
    SELECT n, list(DISTINCT word) AS hit, list_sort(list(DISTINCT item)) AS found
    FROM hits GROUP BY n
)
SELECT doc_id, len(words) AS n_words, coalesce(len(hit), 0) AS n_hit,
       coalesce(len(found), 0) AS n_items,
       sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256,
       hit IS NOT NULL AS contaminated,
       coalesce(len([word FOR word IN hit IF NOT list_contains(hit, word - 1)]), 0) AS n_spans
FROM docs LEFT JOIN totals USING (n)
"""
