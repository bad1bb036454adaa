"""Naive DuckDB reference SQL for the corpus queries that have deterministic results."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

# All language model score columns except the smoothed score. DuckDB has no CRC-32, so this query
# requires a precomputed folds table with doc_id and held_out columns.
BASELINE_SCORES = rf"""
WITH tokens AS (
    SELECT doc_id, held_out,
        unnest(list_append(regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+'), ' end')) AS token
    FROM documents JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT sum(c)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT asking.vec_id AS query_id, found.vec_id,
        list_inner_product(asking.vector, found.vector)::BIGINT AS score
    FROM vectors AS asking JOIN vectors AS found ON asking.vec_id <> found.vec_id
    WHERE asking.vec_id % 20 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 20
"""

_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (
    SELECT doc_id, {_WORDS_SQL} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item, {_WORDS_SQL} AS words, least(len(words), 10) AS size
    FROM benchmark WHERE size > 0
), item_windows AS (
    SELECT item, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM items
), text_windows AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start, size,
        unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM texts, (SELECT DISTINCT size FROM items)
), hits AS (
    SELECT doc_id, item, unnest(range(start, start + size)) AS word
    FROM text_windows JOIN item_windows USING (run)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""

# Expected digests of the formatted conversations after a round trip.
CONVERSATION_DIGESTS = """
SELECT conv_id, n_turns, sha256(lines) AS turns_sha256, length(loss) AS loss_chars,
    sha256(loss) AS loss_sha256
FROM (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS lines,
        string_agg(IF(role = 'assistant', text, ''), '' ORDER BY turn, role, text) AS loss
    FROM (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text
          FROM conversations)
    GROUP BY conv_id
)
"""


def _assign_centroids_sql(codebooks: str) -> str:
    """Build SQL that assigns each subvector to its nearest centroid by exhaustive search."""
    return f"""(
        SELECT DISTINCT ON (vec_id, part) vec_id, label, part, point, entry,
            list_sum([(pair[1] - pair[2]) * (pair[1] - pair[2])
                      FOR pair IN list_zip(point, centre)]) AS distance
        FROM parts JOIN {codebooks} USING (part) ORDER BY distance, entry)"""


def _update_centroids_sql(codebooks: str) -> str:
    """Build SQL that updates the codebooks with one k-means iteration."""
    return f"""(
        SELECT part, entry, coalesce(means, centre) AS centre FROM {codebooks} LEFT JOIN (
            SELECT part, entry, list(mean ORDER BY place) AS means FROM (
                SELECT part, entry, place, floor(sum(x) / count(*))::BIGINT AS mean FROM (
                    SELECT *, unnest(point) AS x, generate_subscripts(point, 1) AS place
                    FROM {_assign_centroids_sql(codebooks)}
                ) GROUP BY ALL
            ) GROUP BY ALL
        ) USING (part, entry))"""


VECTOR_CODES = f"""
WITH parts AS MATERIALIZED (
    SELECT vec_id, label, part, len(embedding) // 4 AS width,
        [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding][part * width + 1:(part + 1) * width]
            AS point
    FROM embeddings, range(4) AS positions(part)
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), after_0 AS MATERIALIZED (
    SELECT part, row_number() OVER (PARTITION BY part ORDER BY vec_id) - 1 AS entry, point AS centre
    FROM parts QUALIFY entry < 256
), {", ".join(f"after_{n + 1} AS MATERIALIZED {_update_centroids_sql(f'after_{n}')}" for n in range(4))}
SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
    sum(distance)::BIGINT AS error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
    (SELECT sha256(string_agg(array_to_string(centre, ','), ',' ORDER BY part, entry)) FROM after_4)
        AS codebooks_sha256
FROM {_assign_centroids_sql("after_4")} GROUP BY vec_id, label
"""
