"""Brute-force DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DUPLICATE_GROUPS = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {_LOWERED} AS lowered FROM documents)
WINDOW copies AS (PARTITION BY lowered)
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE split AS (SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER in_order) AS shingle
    FROM words
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place = 1 OR lead(word) OVER in_order IS NOT NULL
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS n_shared
    FROM shingles AS one JOIN shingles AS other USING (shingle)
    GROUP BY ALL
),
links AS (
    SELECT a, b
    FROM shared JOIN sizes AS one ON one.doc_id = a JOIN sizes AS other ON other.doc_id = b
    WHERE 100 * n_shared >= 80 * (one.n_shingles + other.n_shingles - n_shared)
),
reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = member
)
SELECT doc_id, n_shingles, min(member) AS component_id, doc_id = min(member) AS kept
FROM reached JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
"""

NEAREST_EMBEDDINGS = """
WITH signs AS (
    SELECT vec_id, [n FOR n IN range(1, len(embedding) + 1) IF embedding[n] > 0 AND NOT isnan(embedding[n])] AS ones
    FROM embeddings
    WHERE len(embedding) > 0
),
distances AS (
    SELECT query.vec_id AS query_id, other.vec_id AS neighbour_id,
           len(query.ones) + len(other.ones) - 2 * len(list_intersect(query.ones, other.ones)) AS distance
    FROM signs AS query, signs AS other
    WHERE query.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbour_id) AS rank,
       neighbour_id, distance
FROM distances
QUALIFY rank <= 10
"""


def _nearest_centroids_sql(centroids_table: str) -> str:
    return f"""(
    SELECT * FROM (
        SELECT vec_id, cluster, sum((x - c) * (x - c))::BIGINT AS distance
        FROM components JOIN {centroids_table} USING (place) GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1)"""


def _update_centroids_sql(centroids_table: str) -> str:
    return f"""(
    SELECT cluster, place, coalesce(mean, c) AS c
    FROM {centroids_table} LEFT JOIN (
        SELECT cluster, place, floor(sum(x) / count(*))::BIGINT AS mean
        FROM {_nearest_centroids_sql(centroids_table)} JOIN components USING (vec_id) GROUP BY ALL) USING (cluster, place))"""


EMBEDDING_CLUSTERS = f"""
WITH kept AS (SELECT * FROM embeddings WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64),
components AS MATERIALIZED (
    SELECT vec_id, generate_subscripts(embedding, 1) AS place, floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS x
    FROM kept
),
starts AS (
    SELECT vec_id, (row_number() OVER (ORDER BY sha256('2:' || vec_id)) - 1)::INTEGER AS cluster
    FROM kept QUALIFY cluster < 40
),
centroids_0 AS MATERIALIZED (SELECT cluster, place, x AS c FROM starts JOIN components USING (vec_id)),
{"".join(f"centroids_{n + 1} AS MATERIALIZED {_update_centroids_sql(f'centroids_{n}')}," for n in range(5))}
digests AS (SELECT cluster, sha256(string_agg(c, ',' ORDER BY place)) AS centroid_sha256 FROM centroids_5 GROUP BY ALL)
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, centroid_sha256
FROM {_nearest_centroids_sql("centroids_5")} JOIN digests USING (cluster)
"""

_TERM = rf"unnest(regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"

BENCHMARK_SEARCH = f"""
WITH occurrences AS (SELECT doc_id, {_TERM} AS term FROM documents),
postings AS (SELECT doc_id, term, count(*) AS tf FROM occurrences GROUP BY ALL),
lengths AS (SELECT doc_id, sum(tf) AS n FROM postings GROUP BY ALL),
totals AS (SELECT count(*) AS n_docs, sum(n) AS n_terms FROM lengths),
weights AS (
    SELECT term, floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM postings, totals GROUP BY term, n_docs
),
norms AS (SELECT doc_id, 100 - 90 + 90 * n * n_docs // n_terms AS m FROM lengths, totals),
scores AS (
    SELECT item_id, doc_id, sum(weight * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM (SELECT DISTINCT item_id, {_TERM} AS term FROM benchmark)
    JOIN postings USING (term) JOIN weights USING (term) JOIN norms USING (doc_id)
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
