"""Exact DuckDB reference SQL for `similarity`, comparing all texts that share a token."""

from plotveil.queries.shared_sql import tokens


def neighbours(
    threshold_pct: int, table: str = "exported_comments", id_column: str = "id"
) -> str:
    """Return a subquery of (`id`, `other`) row pairs with Jaccard distance below `threshold_pct`.

    `shared` and `total` are the intersection and union sizes of the two token sets.
    """
    return f"""(
        WITH sets AS MATERIALIZED (
            SELECT {id_column} AS id, row_number() OVER () AS row_id,
                list_distinct({tokens("text")}) AS terms
            FROM {table}
        ), postings AS (
            SELECT id, row_id, len(terms) AS size, unnest(terms) AS term FROM sets
        )
        SELECT a.id, b.id AS other, count(*) AS shared, a.size + b.size - shared AS total
        FROM postings a JOIN postings b ON a.term = b.term AND a.id != b.id
        GROUP BY a.row_id, b.row_id, a.id, b.id, a.size, b.size
        HAVING 100 * (total - shared) < {threshold_pct} * total
    )"""


_OCCURRENCES = f"""(
    SELECT id, row_id, unnest({tokens("text")}) AS term
    FROM (SELECT *, row_number() OVER () AS row_id FROM exported_comments)
)"""

VOCABULARY = f"""
SELECT
    term,
    (row_number() OVER (ORDER BY count(*) DESC, term) - 1)::INT AS term_index,
    count(*) AS n,
    count(DISTINCT row_id) AS n_rows
FROM {_OCCURRENCES} GROUP BY term QUALIFY term_index < 262144
"""

TERM_COUNTS = f"""
SELECT id, term_index, count(*)::INT AS n
FROM {_OCCURRENCES} JOIN ({VOCABULARY}) USING (term) GROUP BY id, row_id, term_index
"""

SIMILAR_PAIRS = f"""
SELECT id AS id_a, other AS id_b, min(1 - shared / total) AS distance
FROM {neighbours(10)} WHERE id < other GROUP BY ALL
"""

IDS_IN_PAIRS = f"SELECT DISTINCT id FROM {neighbours(10)}"

LOOSELY_SIMILAR_COMMENTS = f"""
SELECT id, text FROM exported_comments WHERE id IN (SELECT id FROM {neighbours(95)})
"""

DOCUMENTS_WITHOUT_NEAR_DUPLICATES = f"""
SELECT doc_id, coalesce(len(list_distinct({tokens("text")})), 0)::INT AS n_terms
FROM documents WHERE doc_id NOT IN (SELECT id FROM {neighbours(10, "documents", "doc_id")})
"""

CLUSTERS = f"""
WITH RECURSIVE links AS {neighbours(10)}, reach AS (
    SELECT id, id AS reached FROM links
    UNION
    SELECT reach.id, other FROM reach JOIN links ON links.id = reached
)
SELECT id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY id
"""

COSTS_BY_THRESHOLD = f"""
WITH thresholds AS (SELECT unnest([5, 10, 20, 30]) AS threshold_pct), affected AS (
    SELECT threshold_pct, id, count(DISTINCT other) FILTER (id < other) AS n_pairs
    FROM thresholds JOIN {neighbours(30)} ON 100 * (total - shared) < threshold_pct * total
    GROUP BY ALL
), versions AS (
    SELECT id, count(*) AS n_rows, count(*) FILTER (contains_spoiler) AS n_positive_rows
    FROM exported_comments GROUP BY id
)
SELECT
    threshold_pct,
    coalesce(sum(n_pairs), 0)::BIGINT AS n_pairs,
    count(id) AS n_ids,
    coalesce(sum(n_rows), 0)::BIGINT AS n_rows,
    coalesce(sum(n_positive_rows), 0)::BIGINT AS n_positive_rows
FROM thresholds LEFT JOIN affected USING (threshold_pct) LEFT JOIN versions USING (id)
GROUP BY threshold_pct
"""
