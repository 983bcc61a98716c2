"""Reference queries in DuckDB SQL, used to independently verify the output of some corpus jobs."""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
),
scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""

DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(pieces) AS line, generate_subscripts(pieces, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS pieces FROM documents)
),
filled AS (
    SELECT doc_id, number, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM lines
    WHERE content <> ''
),
runs AS (
    SELECT doc_id, number, contents[:n] AS run, numbers[:n] AS members
    FROM (
        SELECT doc_id, number, list(content) OVER ahead AS contents, list(number) OVER ahead AS numbers
        FROM filled
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
    ), range(1, 4) AS lengths(n)
    WHERE n <= len(contents) AND (n = 3 OR length(array_to_string(contents[:n], '')) >= 200)
),
removed AS (
    SELECT DISTINCT doc_id, unnest(members) AS number, true AS gone
    FROM (FROM runs QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, number) > 1)
),
rebuilt AS (
    SELECT doc_id, count(gone) AS n,
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '') AS text
    FROM lines LEFT JOIN removed USING (doc_id, number)
    GROUP BY doc_id
)
SELECT doc_id, rebuilt.text, coalesce(n, 0) AS n_removed_lines FROM documents LEFT JOIN rebuilt USING (doc_id)
"""
