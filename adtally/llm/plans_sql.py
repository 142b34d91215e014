"""DuckDB SQL equivalents of selected corpus plans. The queries assume unique ids."""

_IS_FINITE_SQL = "len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)"

# Connected components: label each linked id with the smallest id reachable from it.
# Expects links (a, b) in both directions.
_COMPONENTS_CTE = """
    reachable(a, b) AS (
        SELECT a, a FROM links
        UNION SELECT reachable.a, links.b FROM reachable JOIN links ON reachable.b = links.a),
    components AS (SELECT a, min(b) AS smallest FROM reachable GROUP BY a)"""

COSINE_GROUPS = f"""
    WITH RECURSIVE vectors AS (
        SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
        WHERE {_IS_FINITE_SQL} AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
    links AS (
        SELECT x.vec_id AS a, y.vec_id AS b
        FROM vectors x JOIN vectors y ON x.label = y.label AND len(x.vector) = len(y.vector)
        WHERE x.vec_id <> y.vec_id AND list_cosine_similarity(x.vector, y.vector) >= 0.98),
    {_COMPONENTS_CTE}
    SELECT vec_id, (SELECT count(*) FROM links WHERE links.a = vec_id) AS n_links,
        coalesce(smallest, vec_id) AS component_id, coalesce(smallest, vec_id) = vec_id AS kept
    FROM embeddings LEFT JOIN components ON a = vec_id"""

BEST_INNER_PRODUCTS = f"""
    WITH vectors AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
        FROM embeddings WHERE {_IS_FINITE_SQL}),
    scores AS (
        SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
        FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 50 = 0)
    SELECT query_id,
        row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
        vec_id, score
    FROM scores QUALIFY rank <= 5"""

JACCARD_GROUPS = rf"""
    WITH RECURSIVE texts AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id, shingle FROM (
            SELECT doc_id, place, total, string_agg(word, ' ') OVER (
                PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) shingle
            FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place,
                len(words) AS total FROM texts))
        WHERE place <= greatest(total - 5, 0)),
    sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
    links AS (
        SELECT a, b FROM (
            SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
            FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
        JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * shared >= 75 * (x.size + y.size - shared)),
    {_COMPONENTS_CTE}
    SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(smallest, doc_id) AS component_id
    FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN components ON a = doc_id"""

ARCHIVE_RECORDS = """
    WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
    records AS (
        SELECT *, if(strlen(payload) >= 1000,
            nullif(max(page_id) OVER (PARTITION BY payload), page_id), NULL) AS refers_to
        FROM payloads)
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
        if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
    FROM records"""
