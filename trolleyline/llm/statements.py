"""Reference implementations of some corpus jobs in plain DuckDB SQL, used by the tests to verify their results."""

EXACT_DUPLICATE_GROUPS = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
    FROM documents
), judged AS (
    SELECT *, first_value(doc_id) OVER (PARTITION BY bare ORDER BY n_chars DESC, doc_id NULLS LAST) AS keep_id,
           count(*) OVER (PARTITION BY bare) AS group_size
    FROM texts
)
SELECT doc_id, keep_id, group_size, doc_id IS NOT DISTINCT FROM keep_id AS kept, sha256(bare) AS text_sha256
FROM judged
"""

EMBEDDING_COMPONENTS = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x != 0 FOR x IN embedding])
), links AS (
    SELECT one.vec_id, other.vec_id AS linked
    FROM usable AS one JOIN usable AS other ON one.label = other.label AND len(one.vector) = len(other.vector)
    WHERE one.vec_id != other.vec_id AND list_cosine_similarity(one.vector, other.vector) >= 0.93
), reached AS (
    SELECT vec_id, vec_id AS reached_id FROM embeddings
    UNION
    SELECT links.vec_id, reached_id FROM links JOIN reached ON linked = reached.vec_id WHERE reached_id < links.vec_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = embeddings.vec_id) AS n_links,
       component_id, vec_id IS NOT DISTINCT FROM component_id AS kept
FROM embeddings LEFT JOIN (SELECT vec_id, min(reached_id) AS component_id FROM reached GROUP BY vec_id) USING (vec_id)
"""
