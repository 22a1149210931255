"""Brute-force DuckDB reference implementations of the corpus queries fully expressible in SQL."""

_COMPONENTS_CTE = """
reach(id, root) AS (
    SELECT a, a FROM links UNION SELECT b, root FROM reach JOIN links ON a = id),
components AS (SELECT id, min(root) AS root FROM reach GROUP BY id)"""

_LOWER_CASE = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATES = rf"""
WITH RECURSIVE
texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER_CASE}, '[^\x20\x09-\x0D]+') AS words FROM documents),
pairs AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS first, unnest(words[2:]) AS second FROM texts),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', first, second) AS shingle
    FROM pairs WHERE second IS NOT NULL OR n = 1),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 80 * (x.n + y.n - shared.n)),
{_COMPONENTS_CTE}
SELECT doc_id, coalesce(n, 0) AS n_shingles, coalesce(root, doc_id) AS component_id,
       coalesce(root, doc_id) = doc_id AS kept
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN components ON id = doc_id
"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE
usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
links AS (
    SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y USING (label)
    WHERE x.vec_id <> y.vec_id AND list_cosine_similarity(x.v, y.v) >= 0.93),
{_COMPONENTS_CTE}
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
       coalesce(root, vec_id) AS component_id, coalesce(root, vec_id) = vec_id AS kept
FROM embeddings LEFT JOIN components ON id = vec_id
"""

_WORDS = rf"regexp_extract_all({_LOWER_CASE}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_CONTAMINATION = f"""
WITH
texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 10) AS n FROM benchmark),
windows AS (
    SELECT item_id, n, words[i:i + n - 1] AS passage
    FROM items, unnest(range(1, len(words) - n + 2)) AS starts(i) WHERE n > 0),
numbered AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS i FROM texts),
ahead AS (
    SELECT doc_id, i, list(word) OVER (
        PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM numbered),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(i, i + n)) AS word
    FROM (SELECT doc_id, i, n, words[:n] AS passage FROM ahead, (SELECT DISTINCT n FROM windows))
    JOIN windows USING (n, passage)),
totals AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(totals.n_hit, 0) AS n_hit,
       coalesce(totals.n_items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
       totals.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (doc_id)
"""
