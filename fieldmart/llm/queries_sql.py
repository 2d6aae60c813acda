"""DuckDB reference implementations of the corpus queries that can be expressed in plain SQL."""

_WORDS_SQL = r"""regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    )"""

REPEATED_PASSAGES = """
WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS bytes FROM documents),
places AS (SELECT doc_id, bytes, unnest(generate_series(1, octet_length(bytes))) AS n FROM texts),
windows AS (
    SELECT doc_id, n, hex(bytes[n:n]) AS byte,
           n + 199 <= octet_length(bytes) AND count(*) OVER (PARTITION BY bytes[n:n + 199]) > 1
               AS repeats
    FROM places
),
marked AS (
    SELECT doc_id, n, byte, bool_or(repeats) OVER (text ROWS 199 PRECEDING) AS removed,
           bool_or(repeats) OVER (text ROWS BETWEEN 200 PRECEDING AND 1 PRECEDING) AS follows_on
    FROM windows WINDOW text AS (PARTITION BY doc_id ORDER BY n)
)
SELECT doc_id, count(n) AS n_bytes, count(n) FILTER (removed) AS n_removed,
       count(n) FILTER (removed AND follows_on IS NOT TRUE) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY n) FILTER (NOT removed), '')))
           AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""

UNIGRAM_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, unnest(list_append({_WORDS_SQL}, '')) AS token FROM documents
),
counts AS (SELECT token, count(*) AS c FROM tokens SEMI JOIN training USING (doc_id) GROUP BY 1)
SELECT doc_id, count(*) AS n_tokens, count(c) AS n_known,
       (SELECT coalesce(sum(c), 0)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (SELECT coalesce(sum(c + 1), 0) + 1 FROM counts)))
           AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id
"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[n:n + 4], ' ') AS shingle
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 4, 1))) AS n FROM split)
    WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY 1, 2, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT r.doc_id, l.other FROM reach r JOIN links l ON l.doc_id = r.reached
)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = r.doc_id) AS n_shingles,
       min(reached) AS component_id,
       (SELECT count(*) FROM links l WHERE l.doc_id = r.doc_id) AS n_links
FROM reach r GROUP BY doc_id
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS MATERIALIZED (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS weights
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.weights, v.weights)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 5
"""
