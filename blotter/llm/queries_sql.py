"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 2, 1) + 1),
        lambda i: concat_ws(' ', words[i], words[i + 1], words[i + 2]))) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (shingle) WHERE x.doc_id <> y.doc_id GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 90 * (x.n + y.n - shared.n)
), reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM reachable JOIN sizes USING (doc_id) GROUP BY ALL
"""

EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, first_value(doc_id) OVER longest_first AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size,
    doc_id = first_value(doc_id) OVER longest_first AS kept, sha256(content) AS text_sha256
FROM (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
WINDOW longest_first AS (PARTITION BY content ORDER BY code_points DESC, doc_id)
"""
