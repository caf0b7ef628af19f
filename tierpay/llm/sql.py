"""Brute-force DuckDB SQL versions of the exact queries, used as references in tests."""


def _connected_components_sql(ids_query: str) -> str:
    """Build CTEs that label each ``id`` with the smallest id reachable via symmetric ``links``."""
    return f"""
reachable(id, other) AS (
    SELECT id, id FROM ({ids_query})
    UNION SELECT r.id, l.other FROM reachable r JOIN links l ON l.id = r.other),
components AS (SELECT id, min(other) AS component_id FROM reachable GROUP BY id)"""


_FINITE_EMBEDDING_PREDICATE = (
    "len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)"
)

NEAREST_VECTORS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS steps
    FROM embeddings WHERE {_FINITE_EMBEDDING_PREDICATE}),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.steps, c.steps)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 5
"""

EMBEDDING_DUPLICATES_SQL = f"""
WITH RECURSIVE vectors AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE {_FINITE_EMBEDDING_PREDICATE} AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
links AS (
    SELECT a.vec_id AS id, b.vec_id AS other FROM vectors a JOIN vectors b USING (label)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.v, b.v) >= 0.98),
{_connected_components_sql("SELECT vec_id AS id FROM embeddings")}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE links.id = c.id) AS n_links,
    component_id, id = component_id AS kept
FROM components c
"""

JACCARD_COMPONENTS_SQL = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id AS id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT id, unnest(list_transform(
        range(1, greatest(len(words) - 1, 2)), lambda i: concat_ws(' ', words[i], words[i + 1],
                                                                   words[i + 2]))) AS shingle
    FROM worded WHERE len(words) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY id) AS size FROM shingles),
links AS (
    SELECT a.id, b.id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.id, b.id, a.size, b.size HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))),
{_connected_components_sql("SELECT id FROM worded")}
SELECT id AS doc_id, (SELECT count(*) FROM shingles s WHERE s.id = c.id) AS n_shingles, component_id
FROM components c
"""

EXACT_DUPLICATES_SQL = r"""
WITH spaced AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents)
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = keep_id AS kept, sha256(text) AS text_sha256
FROM spaced WINDOW equal AS (PARTITION BY text)
"""


def _assignment_cte(step: int) -> str:
    """Build a CTE that assigns each vector to its nearest centroid after ``step`` iterations."""
    return f"""
assigned_{step} AS (
    SELECT vec_id, cluster, sum((v.x - c.x) * (v.x - c.x))::BIGINT AS distance
    FROM components v JOIN centroids_{step} c USING (axis) GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1)"""


def _iteration_ctes(step: int) -> str:
    """Build the CTEs for one k-means iteration: ``_assignment_cte`` and the centroid update."""
    return f"""{_assignment_cte(step)},
centroids_{step + 1} AS (
    SELECT cluster, axis, coalesce(mean, x) AS x FROM centroids_{step} LEFT JOIN (
        SELECT cluster, axis, floor(sum(x) / count(*))::BIGINT AS mean
        FROM assigned_{step} JOIN components USING (vec_id) GROUP BY cluster, axis
    ) USING (cluster, axis))"""


EMBEDDING_CLUSTERS_SQL = f"""
WITH components AS (
    SELECT vec_id, unnest(range(64)) AS axis, floor(64 * unnest(embedding)::DOUBLE)::BIGINT AS x
    FROM embeddings WHERE len(embedding) = 64 AND {_FINITE_EMBEDDING_PREDICATE}),
centroids_0 AS (
    SELECT dense_rank() OVER (ORDER BY sha256('1:' || vec_id))::INT - 1 AS cluster, axis, x
    FROM components QUALIFY cluster < 16),
{",".join(map(_iteration_ctes, range(3)))},{_assignment_cte(3)},
digests AS (
    SELECT cluster, sha256(string_agg(x, ',' ORDER BY axis)) AS centroid_sha256
    FROM centroids_3 GROUP BY cluster)
SELECT vec_id, cluster, distance,
    sum(distance) OVER (PARTITION BY cluster)::BIGINT AS cluster_inertia,
    sum(distance) OVER ()::BIGINT AS inertia, centroid_sha256
FROM assigned_3 JOIN digests USING (cluster)
"""
